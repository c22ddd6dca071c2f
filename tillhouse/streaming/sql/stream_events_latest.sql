SELECT * FROM stg_marketing_events
