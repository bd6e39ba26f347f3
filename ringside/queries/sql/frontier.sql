WITH linked AS (
    SELECT url_key, min(found_at) AS first_found_at
    FROM link_targets WHERE url_key IS NOT NULL GROUP BY url_key)
SELECT url_key,
    CASE bool_or(usable) WHEN true THEN 'fetched' WHEN false THEN 'failed' ELSE 'pending'
        END AS state,
    first_found_at,
    min(fetched_at) FILTER (usable) AS first_usable_at
FROM linked LEFT JOIN keyed_fetches USING (url_key)
GROUP BY url_key, first_found_at
