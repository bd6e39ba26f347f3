SELECT @present(event_link) AS event_link FROM raw_event_links
