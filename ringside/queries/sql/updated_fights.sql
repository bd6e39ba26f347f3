SELECT * FROM (
    SELECT * EXCLUDE (origin) FROM cleaned_rows WHERE origin = 'update'
    UNION ALL BY NAME
    SELECT * EXCLUDE (fight_year) FROM published_fights)
QUALIFY row_number() OVER (
    PARTITION BY fight_link ORDER BY scraped_at DESC NULLS LAST, update_id DESC) = 1
