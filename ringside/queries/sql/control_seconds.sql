SELECT fight_link, ctrl_1, ctrl_2,
    CASE WHEN contains(ctrl_1, ':') THEN @clock(ctrl_1) ELSE 0 END AS ctrl_1_seconds,
    CASE WHEN contains(ctrl_2, ':') THEN @clock(ctrl_2) ELSE 0 END AS ctrl_2_seconds
FROM raw_fights
