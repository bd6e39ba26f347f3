SELECT url_key, count(DISTINCT link_id) AS n_links, min(found_at) AS first_found_at
FROM link_targets ANTI JOIN keyed_fetches USING (url_key)
WHERE url_key IS NOT NULL
GROUP BY url_key
