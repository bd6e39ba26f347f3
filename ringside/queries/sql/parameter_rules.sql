WITH pieced AS (
    SELECT DISTINCT
        split_part(url_key, '/', 3) AS host,
        split_part(url_key, '?', 1) AS address,
        regexp_extract_all(regexp_extract(url_key, '(?s)\?(.*)', 1), '[^&]+') AS pieces,
        [split_part(piece, '=', 1) FOR piece IN pieces] AS parameters,
        html
    FROM current_pages JOIN fetched_pages USING (fetch_id)
), variants AS (
    SELECT
        host,
        parameter,
        count(*) FILTER (list_contains(parameters, parameter)) AS n_pages,
        count(*) AS size,
        count(DISTINCT html) AS n_contents
    FROM pieced
    JOIN (SELECT DISTINCT host, unnest(parameters) AS parameter FROM pieced) USING (host)
    GROUP BY host, parameter, address, [p FOR p IN pieces IF split_part(p, '=', 1) != parameter]
)
SELECT
    host,
    parameter,
    sum(n_pages)::BIGINT AS n_pages,
    count(*) FILTER (size > 1 AND n_contents = 1) AS support,
    count(*) FILTER (n_contents > 1) AS counterexamples,
    support > 0 AND counterexamples = 0 AS droppable
FROM variants
GROUP BY host, parameter
