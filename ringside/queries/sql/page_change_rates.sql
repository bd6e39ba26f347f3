WITH spans AS (
    SELECT url_key, count(*) AS n_fetches,
        date_diff('microsecond', min(fetched_at), max(fetched_at)) / 86400e6 AS days
    FROM keyed_fetches WHERE usable GROUP BY url_key)
SELECT url_key, spans.n_fetches, version::BIGINT - 1 AS n_changes, days,
    ln(1 + n_changes / (spans.n_fetches - n_changes - 0.5)) * (spans.n_fetches - 1) / days
        AS changes_per_day
FROM spans JOIN page_versions USING (url_key)
WHERE valid_to IS NULL AND days > 0
