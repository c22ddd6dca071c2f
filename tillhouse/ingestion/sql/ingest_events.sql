SELECT * EXCLUDE (page_id, event_index) FROM paged_events
