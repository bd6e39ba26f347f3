SELECT link_id, url FROM link_targets
