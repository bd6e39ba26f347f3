SELECT DISTINCT *, @key(url) AS url_key,
    coalesce(status BETWEEN 200 AND 299 AND html IS NOT NULL, false) AS usable
FROM fetched_pages
WHERE url_key IS NOT NULL
