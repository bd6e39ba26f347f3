WITH readings AS (
    SELECT *,
        string_split(nullif(regexp_extract(time_format, '\((\d+(-\d+)*)\)$', 1), ''), '-')
            ::HUGEINT[] AS lengths,
        CASE WHEN regexp_full_match(time, '\d+:[0-5]\d') THEN @clock(time) END AS clock
    FROM published_fights)
SELECT *,
    TRY_CAST(60 * list_sum(lengths) AS BIGINT) AS scheduled_seconds,
    TRY_CAST(CASE
        WHEN lengths IS NULL AND round = 1 THEN clock
        WHEN round BETWEEN 1 AND len(lengths) AND clock <= 60 * lengths[round]
            THEN 60 * (list_sum(lengths[:round]) - lengths[round]) + clock
        END AS BIGINT) AS fight_seconds
FROM readings
