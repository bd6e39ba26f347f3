-- The cleaner applied to the raw fights as they are, to them stripped, and to the later scrapes.
WITH texts AS (
    SELECT 'raw' AS origin, * FROM fights_with_nulls
    UNION ALL BY NAME
    SELECT 'stripped' AS origin, @present(COLUMNS(*)) FROM stripped_fights
    UNION ALL BY NAME
    SELECT 'update' AS origin, * FROM prepared_updates),
typed AS (
    SELECT * REPLACE (
        coalesce(referee, 'Unknown') AS referee,
        @long_date(date) AS date,
        coalesce(@count(round), 0) AS round,
        coalesce(@count(kd_1), 0) AS kd_1,
        coalesce(@count(kd_2), 0) AS kd_2,
        coalesce(@count(sig_head_1), @pair(sig_head_1)[1], 0) AS sig_head_1,
        coalesce(@count(sig_head_2), @pair(sig_head_2)[1], 0) AS sig_head_2,
        coalesce(@count(sig_body_1), @pair(sig_body_1)[1], 0) AS sig_body_1,
        coalesce(@count(sig_body_2), @pair(sig_body_2)[1], 0) AS sig_body_2,
        coalesce(@count(sig_leg_1), @pair(sig_leg_1)[1], 0) AS sig_leg_1,
        coalesce(@count(sig_leg_2), @pair(sig_leg_2)[1], 0) AS sig_leg_2)
    FROM texts)
SELECT * EXCLUDE (update_id, scraped_at),
    try(sig_head_1 + sig_body_1 + sig_leg_1) AS total_sig_strikes_1,
    try(sig_head_2 + sig_body_2 + sig_leg_2) AS total_sig_strikes_2,
    CASE WHEN contains(ctrl_1, ':') THEN @clock(ctrl_1) ELSE 0 END AS ctrl_1_seconds,
    CASE WHEN contains(ctrl_2, ':') THEN @clock(ctrl_2) ELSE 0 END AS ctrl_2_seconds,
    update_id,
    scraped_at
FROM typed
