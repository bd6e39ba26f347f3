SELECT fight_year, coalesce(method, 'Unknown') AS method, count(*) AS n_fights,
    count(*) / sum(count(*)) OVER (PARTITION BY fight_year) AS year_share,
    avg(fight_seconds) AS mean_seconds,
    avg(total_sig_strikes_1 + total_sig_strikes_2) AS mean_sig_strikes
FROM timed_fights
WHERE date IS NOT NULL
GROUP BY 1, 2
