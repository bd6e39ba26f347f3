SELECT b.fight_link, b.side, b.fighter, b.date,
    count(p.date) AS prior_bouts,
    count(*) FILTER (p.result = 'W') AS prior_wins,
    count(*) FILTER (p.result = 'L') AS prior_losses,
    coalesce(sum(p.kd), 0)::BIGINT AS prior_kd,
    coalesce(sum(p.sig_landed), 0)::BIGINT AS prior_sig_landed,
    coalesce(sum(p.sig_absorbed), 0)::BIGINT AS prior_sig_absorbed,
    coalesce(sum(p.ctrl_seconds), 0)::BIGINT AS prior_ctrl_seconds,
    (b.date - max(p.date))::INT AS days_since_last
FROM fighter_bouts b LEFT JOIN fighter_bouts p ON p.fighter = b.fighter AND p.date < b.date
WHERE b.date IS NOT NULL
GROUP BY b.fight_link, b.side, b.fighter, b.date
