SELECT @present(COLUMNS(*)) FROM raw_fights
