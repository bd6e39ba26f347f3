WITH changes AS (
    SELECT *, html IS DISTINCT FROM lag(html) OVER history AS changed,
        row_number() OVER history AS n, count(*) OVER (PARTITION BY url_key) AS total
    FROM keyed_fetches
    WHERE usable
    WINDOW history AS (PARTITION BY url_key ORDER BY fetched_at, fetch_id))
SELECT url_key, (row_number() OVER history)::INT AS version, fetch_id AS first_fetch_id,
    fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to,
    coalesce(lead(n) OVER history, total + 1) - n AS n_fetches
FROM changes
WHERE changed
WINDOW history AS (PARTITION BY url_key ORDER BY n)
