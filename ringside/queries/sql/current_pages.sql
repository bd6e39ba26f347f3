SELECT url_key,
    CASE regexp_extract(url_key, '^\w+://[^/]+(/events$|/events\?|/event/|/fight/)', 1)
        WHEN '' THEN 'other' WHEN '/event/' THEN 'event' WHEN '/fight/' THEN 'fight'
        ELSE 'listing' END AS kind,
    fetch_id, url, fetched_at, count(*) OVER (PARTITION BY url_key) AS n_fetches
FROM keyed_fetches
WHERE usable
QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY fetched_at DESC, fetch_id DESC) = 1
