SELECT url_key, count(*) AS n_attempts, min(fetched_at) AS first_tried_at,
    max(fetched_at) AS last_tried_at, last(status ORDER BY fetched_at, fetch_id) AS last_status
FROM keyed_fetches
GROUP BY url_key
HAVING NOT bool_or(usable)
