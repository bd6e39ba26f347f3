SELECT column_name, raw_value, count(*) AS n_rows
FROM fights_with_nulls UNPIVOT (raw_value FOR column_name IN (COLUMNS(*)))
WHERE CASE
    WHEN column_name = 'date' THEN @long_date(raw_value) IS NULL
    WHEN column_name IN ('round', 'kd_1', 'kd_2') THEN @count(raw_value) IS NULL
    WHEN column_name IN ('ctrl_1', 'ctrl_2') THEN @clock(raw_value) IS NULL
    WHEN regexp_matches(column_name, '^sig_(head|body|leg)')
        THEN @count(raw_value) IS NULL AND @pair(raw_value) IS NULL
    END
GROUP BY ALL
