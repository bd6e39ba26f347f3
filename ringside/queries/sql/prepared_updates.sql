WITH stripped AS (
    SELECT DISTINCT update_id, scraped_at, @strip(COLUMNS(* EXCLUDE (update_id, scraped_at)))
    FROM fight_updates)
SELECT update_id, scraped_at, @present(COLUMNS(* EXCLUDE (update_id, scraped_at)))
FROM stripped
WHERE @present(fight_link) IS NOT NULL
