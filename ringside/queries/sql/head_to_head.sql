SELECT a.fighter AS fighter_a, b.fighter AS fighter_b, count(*) AS n_fights,
    count(*) FILTER (a.result = 'W') AS wins_a, count(*) FILTER (b.result = 'W') AS wins_b,
    min(a.date) AS first_date, max(a.date) AS last_date
FROM fighter_bouts a JOIN fighter_bouts b ON a.fight_link = b.fight_link AND a.fighter < b.fighter
GROUP BY ALL
HAVING n_fights > 1
