SELECT year(date)::INT AS fight_year,
    (row_number() OVER (PARTITION BY year(date) ORDER BY sig_landed DESC, fight_link, side))::INT
        AS rank,
    fight_link, side, fighter, opponent, sig_landed
FROM fighter_bouts
WHERE date IS NOT NULL AND sig_landed IS NOT NULL
QUALIFY rank <= 10
