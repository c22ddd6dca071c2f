SELECT date_trunc('hour', occurred_at) AS hour_start, event_category, count(DISTINCT event_id) AS events
FROM fetched_events WHERE occurred_at IS NOT NULL GROUP BY ALL
