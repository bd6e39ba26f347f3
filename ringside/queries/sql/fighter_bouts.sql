SELECT fight_link, 1 AS side, date, name_1 AS fighter, name_2 AS opponent, win_loss_1 AS result,
    method, kd_1 AS kd, @pair(sig_str_1)[1] AS sig_landed, @pair(sig_str_1)[2] AS sig_attempted,
    @pair(total_str_1)[1] AS total_landed, @pair(total_str_1)[2] AS total_attempted,
    @pair(sig_str_2)[1] AS sig_absorbed, sig_head_1 AS sig_head, sig_body_1 AS sig_body,
    sig_leg_1 AS sig_leg, ctrl_1_seconds AS ctrl_seconds, fight_seconds
FROM timed_fights WHERE name_1 != name_2
UNION ALL
SELECT fight_link, 2, date, name_2, name_1, win_loss_2,
    method, kd_2, @pair(sig_str_2)[1], @pair(sig_str_2)[2],
    @pair(total_str_2)[1], @pair(total_str_2)[2],
    @pair(sig_str_1)[1], sig_head_2, sig_body_2,
    sig_leg_2, ctrl_2_seconds, fight_seconds
FROM timed_fights WHERE name_1 != name_2
