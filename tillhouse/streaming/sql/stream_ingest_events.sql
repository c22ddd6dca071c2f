SELECT * FROM paged_events
