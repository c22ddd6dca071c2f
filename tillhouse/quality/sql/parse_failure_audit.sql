WITH audited(source_table, column_name, kind, texts) AS (
    SELECT 'raw_customers', 'signup_date', 'date', list(signup_date) FROM raw_customers
    UNION ALL SELECT 'raw_orders', 'order_date', 'any date', list(order_date) FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'created_at', 'time', list(created_at) FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'updated_at', 'time', list(updated_at) FROM raw_orders
    UNION ALL SELECT 'raw_products', 'created_at', 'date', list(created_at) FROM raw_products
    UNION ALL SELECT 'raw_payments', 'processed_at', 'time', list(processed_at) FROM raw_payments
    UNION ALL SELECT 'raw_sessions', 'session_start', 'time', list(session_start) FROM raw_sessions
    UNION ALL SELECT 'raw_sessions', 'session_end', 'time', list(session_end) FROM raw_sessions
    UNION ALL SELECT 'raw_reviews', 'submitted_at', 'date', list(submitted_at) FROM raw_reviews
    UNION ALL SELECT 'raw_marketing_events', 'occurred_at', 'time', list(occurred_at) FROM raw_marketing_events
), judged AS (
    SELECT
        source_table, column_name, text, count(*) AS copies,
        ifnull(trim(text, ' '), '') = '' AS is_missing,
        coalesce(
            TRY_CAST(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE),
            if(kind = 'time', TRY_CAST(regexp_extract(text, time_shape) AS TIMESTAMP), NULL),
            if(kind = 'any date', try_strptime(regexp_extract(text, '^\d{4}/\d\d/\d\d$'), '%Y/%m/%d'), NULL),
            if(kind = 'any date',
                try_strptime(regexp_extract(text, '^\d\d.\d\d.\d{4}$'), ['%d-%m-%Y', '%m/%d/%Y']), NULL)
        ) IS NOT NULL AS is_parsed
    FROM (SELECT source_table, column_name, kind, unnest(texts) AS text FROM audited) JOIN text_shapes ON true
    GROUP BY ALL
)
SELECT
    source_table, column_name,
    ifnull(sum(copies), 0)::BIGINT AS total_rows,
    ifnull(sum(copies) FILTER (is_missing), 0)::BIGINT AS missing_rows,
    ifnull(sum(copies) FILTER (is_parsed), 0)::BIGINT AS parsed_rows,
    total_rows - missing_rows - parsed_rows AS failed_rows,
    first(text ORDER BY copies DESC, text) FILTER (NOT is_missing AND NOT is_parsed) AS commonest_failure
FROM (SELECT source_table, column_name FROM audited) NATURAL LEFT JOIN judged
GROUP BY source_table, column_name
