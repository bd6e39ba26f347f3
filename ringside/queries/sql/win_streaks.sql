WITH numbered AS (
    SELECT fighter, date, result,
        count(*) FILTER (result IS DISTINCT FROM 'W')
            OVER (PARTITION BY fighter ORDER BY date, fight_link) AS setbacks
    FROM fighter_bouts WHERE date IS NOT NULL),
streaks AS (
    SELECT fighter, setbacks, count(*) FILTER (result = 'W') AS wins,
        min(date) FILTER (result = 'W') AS streak_start,
        max(date) FILTER (result = 'W') AS streak_end
    FROM numbered GROUP BY ALL)
SELECT fighter, wins AS longest_streak, streak_start, streak_end,
    arg_max(wins, setbacks) OVER (PARTITION BY fighter) AS current_streak
FROM streaks
QUALIFY row_number() OVER (PARTITION BY fighter ORDER BY wins DESC, setbacks) = 1
