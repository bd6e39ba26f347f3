WITH verdicts AS (
    SELECT fight_link,
        date IS NULL AS no_date,
        coalesce(name_1 = name_2, true) AS bad_names,
        [win_loss_1, win_loss_2] NOT IN (['W', 'L'], ['L', 'W'], ['D', 'D'], ['NC', 'NC'])
            OR win_loss_1 IS NULL OR win_loss_2 IS NULL AS bad_outcome,
        fight_seconds IS NULL AS bad_clock,
        list_bool_or([strikes[1] > strikes[2] FOR strikes IN
            [@pair(sig_str_1), @pair(sig_str_2), @pair(total_str_1), @pair(total_str_2)]])
            AS landed_over_attempted,
        total_sig_strikes_1 != @pair(sig_str_1)[1] OR total_sig_strikes_2 != @pair(sig_str_2)[1]
            AS targets_mismatch,
        ctrl_1_seconds NOT BETWEEN 0 AND fight_seconds
            OR ctrl_2_seconds NOT BETWEEN 0 AND fight_seconds AS control_out_of_range
    FROM timed_fights)
SELECT fight_link, rule
FROM verdicts UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (fight_link))))
WHERE broken
