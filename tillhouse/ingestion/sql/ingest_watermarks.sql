SELECT
    source_name, max(started_at) AS last_fetched_at,
    last(final_cursor ORDER BY started_at, batch_id) AS last_cursor,
    sum(events_loaded)::BIGINT AS records_fetched,
    if(count(*) > 1, last(finished_at ORDER BY started_at, batch_id), NULL) AS updated_at
FROM loader_runs WHERE succeeded GROUP BY source_name
