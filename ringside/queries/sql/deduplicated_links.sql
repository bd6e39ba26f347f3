SELECT url_key, url, link_id, parent_url, pos,
    count(DISTINCT link_id) OVER (PARTITION BY url_key) AS n_links
FROM link_targets
WHERE url_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY parent_url NULLS LAST, pos, link_id) = 1
