WITH readings AS (
    SELECT *,
        @long_date(date) AS long_date,
        CASE WHEN regexp_full_match(@strip(date), '[A-Za-z]{3} \d\d?, \d{4}')
            THEN try_strptime(@strip(date), '%b %d, %Y')::DATE END AS short_date,
        CASE WHEN regexp_full_match(@strip(date), '\d{4}-\d\d-\d\d')
            THEN try_strptime(@strip(date), '%Y-%m-%d')::DATE END AS iso_date
    FROM raw_fights)
SELECT *,
    coalesce(long_date, short_date, iso_date) AS day,
    CASE day WHEN long_date THEN 'long' WHEN short_date THEN 'short' WHEN iso_date THEN 'iso'
        END AS form
FROM readings
