SELECT fetch_id, url, status, length(html) AS n_chars
FROM fetched_pages
WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL
