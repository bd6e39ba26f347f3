SELECT DISTINCT * FROM raw_fights
