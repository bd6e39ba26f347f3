SELECT start_id, page::INT AS page, replace(url_template, '{p}', page::VARCHAR) AS url
FROM (SELECT *, unnest(generate_series(1, coalesce(n_pages, 1))) AS page FROM crawl_starts)
WHERE url_template IS NOT NULL
