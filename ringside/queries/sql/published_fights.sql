SELECT * EXCLUDE (origin, update_id, scraped_at), year(date)::INT AS fight_year
FROM (SELECT DISTINCT * FROM cleaned_rows)
WHERE origin = 'stripped' AND fight_link IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY fight_link) = 1
