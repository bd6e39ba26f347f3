WITH standing AS (
    SELECT * FROM prepared_updates
    QUALIFY row_number() OVER (
        PARTITION BY fight_link ORDER BY scraped_at DESC, update_id DESC) = 1),
sides AS (
    SELECT unnest([name_1, name_2]) AS fighter, unnest([win_loss_1, win_loss_2]) AS result
    FROM standing WHERE name_1 != name_2)
SELECT fighter, count(*) AS bouts,
    count(*) FILTER (result = 'W') AS wins, count(*) FILTER (result = 'L') AS losses,
    count(*) FILTER (result = 'D') AS draws, count(*) FILTER (result = 'NC') AS no_contests
FROM sides
GROUP BY fighter
