WITH cells AS (
    SELECT 'raw_event_links' AS table_name, 0 AS position, 'event_link' AS column_name,
        event_link AS value
    FROM event_links_with_nulls
    UNION ALL
    SELECT 'raw_fights', unnest(range(29))::INT, unnest(json_keys(to_json(f))),
        unnest([*COLUMNS(*)])
    FROM fights_with_nulls f)
SELECT table_name, position, column_name,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(@strip(value), '[+-]?\d+'))
            AND count(@count(value)) = count(value) THEN 'long'
        WHEN bool_and(regexp_full_match(@strip(value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double'
        ELSE 'string' END AS data_type,
    count(value) AS non_null,
    count(*) AS n_rows
FROM cells
GROUP BY ALL
