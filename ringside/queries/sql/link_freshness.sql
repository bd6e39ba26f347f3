WITH attempts AS (
    SELECT url_key, fetched_at, fetch_id, status
    FROM keyed_fetches
    QUALIFY row_number() OVER (PARTITION BY url_key, fetched_at ORDER BY fetch_id DESC) = 1
)
SELECT
    link_id,
    linked.url_key,
    found_at,
    earlier.fetch_id AS last_fetch_id,
    earlier.status AS last_status,
    date_sub('second', earlier.fetched_at, found_at) AS age_seconds,
    later.fetch_id AS next_fetch_id,
    later.status AS next_status,
    date_sub('second', found_at, later.fetched_at) AS wait_seconds
FROM (SELECT DISTINCT link_id, url_key, found_at FROM link_targets WHERE url_key IS NOT NULL) linked
ASOF LEFT JOIN attempts earlier
    ON linked.url_key = earlier.url_key AND found_at >= earlier.fetched_at
ASOF LEFT JOIN attempts later ON linked.url_key = later.url_key AND found_at < later.fetched_at
