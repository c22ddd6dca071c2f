WITH raw_marketing_events AS (
    SELECT * FROM raw_marketing_events AS r
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY row(_fetched_at, r) DESC) = 1
)
SELECT * FROM (${fetched_events})
