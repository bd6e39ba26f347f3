WITH steps AS (
    SELECT fight_link, update_id, scraped_at, column_name,
        lag(value) OVER history AS old_value, value AS new_value, row_number() OVER history AS n
    FROM prepared_updates UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (fight_link, update_id, scraped_at))))
    WINDOW history AS (PARTITION BY fight_link, column_name ORDER BY scraped_at, update_id))
SELECT * EXCLUDE (n) FROM steps WHERE n > 1 AND old_value IS DISTINCT FROM new_value
