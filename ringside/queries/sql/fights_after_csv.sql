SELECT nullif(COLUMNS(*), '') FROM raw_fights
