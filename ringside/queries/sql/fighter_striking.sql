SELECT fighter, count(*) AS bouts,
    sum(fight_seconds)::BIGINT AS seconds,
    sum(kd)::BIGINT AS knockdowns,
    60 * sum(sig_landed) / sum(fight_seconds) AS landed_per_minute,
    60 * sum(sig_absorbed) / sum(fight_seconds) AS absorbed_per_minute,
    sum(sig_landed) / nullif(sum(sig_attempted), 0) AS accuracy,
    sum(coalesce(ctrl_seconds, 0)) / sum(fight_seconds) AS control_share
FROM fighter_bouts
WHERE fight_seconds > 0 AND sig_landed IS NOT NULL AND sig_absorbed IS NOT NULL
GROUP BY fighter
