SELECT fight_link, column_name, count(*) AS n_versions, count(DISTINCT [value]) AS n_values
FROM (SELECT COLUMNS(*)::VARCHAR FROM wrangled_fights WHERE fight_link IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (fight_link))))
GROUP BY ALL
HAVING n_values > 1
