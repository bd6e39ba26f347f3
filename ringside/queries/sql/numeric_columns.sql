SELECT COLUMNS('^(?:round|kd|sig_[hbl]|total_sig)|seconds$') FROM cleaned_rows WHERE origin = 'raw'
