SELECT raw_link AS fight_link,
    TRY_CAST(regexp_extract(COLUMNS(* EXCLUDE (raw_link)), '^[\d.eE+-]+$') AS DOUBLE)
FROM (
    SELECT raw_link, @strip(COLUMNS(* EXCLUDE (raw_link)))
    FROM (SELECT fight_link AS raw_link, COLUMNS('^(?:round|kd|sig_[hbl])') FROM raw_fights))
