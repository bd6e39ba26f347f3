SELECT url, @key(url) AS url_key
FROM (SELECT url FROM fetched_pages UNION SELECT href FROM found_links)
WHERE url IS NOT NULL
