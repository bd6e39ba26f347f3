SELECT referee, count(*) AS n_fights,
    count(*) FILTER (method IN ('KO/TKO', 'Submission')) AS n_finishes,
    n_finishes / n_fights AS finish_share,
    median(fight_seconds) FILTER (method IN ('KO/TKO', 'Submission')) AS median_finish_seconds
FROM timed_fights
GROUP BY referee
