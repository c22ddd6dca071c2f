SELECT
    source_name, batch_id,
    ifnull(
        max(date_trunc('second', started_at)) FILTER (succeeded) OVER earlier, TIMESTAMP '2023-01-01 00:00:00'
    ) AS since_at,
    date_trunc('second', started_at) AS until_at,
    pages, bad_pages, events_loaded, repeated_events, succeeded
FROM loader_runs
WINDOW earlier AS (
    PARTITION BY source_name ORDER BY started_at, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
