WITH raw_marketing_events AS (
    SELECT * REPLACE ('' AS properties) FROM (FROM raw_marketing_events UNION ALL FROM ingest_events)
)
SELECT * EXCLUDE (properties) FROM (${stg_marketing_events})
