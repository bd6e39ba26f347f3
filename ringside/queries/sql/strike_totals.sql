SELECT fight_link, total_sig_strikes_1, total_sig_strikes_2 FROM cleaned_rows WHERE origin = 'raw'
