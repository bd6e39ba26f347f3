SELECT fight_link,
    @pair(sig_str_1)[1] AS sig_landed_1, @pair(sig_str_1)[2] AS sig_attempted_1,
    @pair(sig_str_2)[1] AS sig_landed_2, @pair(sig_str_2)[2] AS sig_attempted_2,
    @pair(total_str_1)[1] AS total_landed_1, @pair(total_str_1)[2] AS total_attempted_1,
    @pair(total_str_2)[1] AS total_landed_2, @pair(total_str_2)[2] AS total_attempted_2
FROM raw_fights
