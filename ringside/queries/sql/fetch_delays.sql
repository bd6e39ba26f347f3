SELECT url_key, found_hour, (
    SELECT min(date_diff('hour', found_hour, fetched_at))::INTEGER
    FROM keyed_fetches
    WHERE keyed_fetches.url_key = linked.url_key
        AND date_diff('hour', found_hour, fetched_at) BETWEEN 0 AND 72
) AS wait_hours
FROM (SELECT DISTINCT url_key, date_trunc('hour', found_at) AS found_hour FROM link_targets) linked
WHERE url_key IS NOT NULL
