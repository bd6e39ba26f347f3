SELECT fighter, count(*) AS bouts,
    count(*) FILTER (result = 'W') AS wins,
    count(*) FILTER (result = 'L') AS losses,
    count(*) FILTER (result = 'D') AS draws,
    count(*) FILTER (result = 'NC') AS no_contests,
    count(*) FILTER (result = 'W' AND method = 'KO/TKO') AS ko_wins,
    count(*) FILTER (result = 'W' AND method = 'Submission') AS submission_wins,
    count(*) FILTER (result = 'W' AND method LIKE 'Decision%') AS decision_wins,
    min(date) AS first_date, max(date) AS last_date
FROM fighter_bouts
GROUP BY fighter
