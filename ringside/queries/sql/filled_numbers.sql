WITH cells AS (
    SELECT fight_link, unnest(json_keys(to_json(f))) AS column_name, unnest([*COLUMNS(*)]) AS text
    FROM raw_fights f)
SELECT fight_link, column_name, data_type,
    CASE WHEN @present(text) IS NULL THEN 0 ELSE TRY_CAST(@strip(text) AS DOUBLE) END AS value,
    @present(text) IS NULL AS was_missing
FROM cells JOIN column_profiles USING (column_name)
WHERE data_type != 'string'
