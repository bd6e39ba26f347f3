SELECT @strip(COLUMNS(*)) FROM raw_fights
