SELECT
    id AS session_id, anonymous_id, customer_id,
    TRY_CAST(regexp_extract(session_start, time_shape) AS TIMESTAMP) AS session_started_at,
    TRY_CAST(regexp_extract(session_end, time_shape) AS TIMESTAMP) AS session_ended_at,
    date_diff('second', session_started_at, session_ended_at) AS session_duration_seconds,
    lower(trim(channel, ' ')) AS channel,
    nullif(trim(COLUMNS('utm_.*|landing_page'), ' '), '') AS "\0",
    lower(trim(device_type, ' ')) AS device_type,
    upper(trim(country_code, ' ')) AS country_code,
    lower(trim(converted, ' ')) IS NOT DISTINCT FROM 'true' AS did_convert,
    order_id, _loaded_at
FROM raw_sessions JOIN text_shapes ON true
