SELECT DISTINCT * EXCLUDE (origin, update_id, scraped_at) FROM cleaned_rows WHERE origin = 'raw'
