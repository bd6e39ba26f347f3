SELECT regexp_extract(url_key, '://([^/]*)', 1) AS host,
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS n_fetches,
    count(*) FILTER (usable) AS n_usable,
    count(*) FILTER (status BETWEEN 300 AND 399) AS n_3xx,
    count(*) FILTER (status >= 400) AS n_errors,
    count(*) FILTER (status IS NULL) AS n_timeouts
FROM keyed_fetches
GROUP BY ALL
