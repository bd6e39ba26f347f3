WITH earlier AS (
    SELECT now.fight_link, now.side, past.opponent, past.result
    FROM fighter_bouts now JOIN fighter_bouts past ON past.fighter = now.fighter AND past.date < now.date
    QUALIFY count(DISTINCT now.side) OVER (PARTITION BY now.fight_link, past.opponent) = 2
)
SELECT fight_link, count(DISTINCT opponent) AS n_common,
    count(*) FILTER (side = 1) AS bouts_1,
    count(*) FILTER (side = 1 AND result = 'W') AS wins_1,
    count(*) FILTER (side = 1 AND result = 'L') AS losses_1,
    count(*) FILTER (side = 2) AS bouts_2,
    count(*) FILTER (side = 2 AND result = 'W') AS wins_2,
    count(*) FILTER (side = 2 AND result = 'L') AS losses_2
FROM (SELECT DISTINCT fight_link FROM fighter_bouts WHERE date IS NOT NULL)
LEFT JOIN earlier USING (fight_link)
GROUP BY fight_link
