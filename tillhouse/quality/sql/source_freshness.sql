SELECT
    source_table, max_loaded_at,
    (epoch_us((SELECT run_at FROM run_clock)) - epoch_us(max_loaded_at)) / 3600e6 AS age_hours,
    warn_after_hours, error_after_hours,
    CASE
        WHEN max_loaded_at + to_hours(warn_after_hours) >= (SELECT run_at FROM run_clock) THEN 'pass'
        WHEN max_loaded_at + to_hours(error_after_hours) >= (SELECT run_at FROM run_clock) THEN 'warn'
        ELSE 'error'
    END AS status
FROM (
    SELECT 'raw_customers', max(_loaded_at), 24, 48 FROM raw_customers
    UNION ALL SELECT 'raw_orders', max(_loaded_at), 24, 48 FROM raw_orders
    UNION ALL SELECT 'raw_order_items', max(_loaded_at), 24, 48 FROM raw_order_items
    UNION ALL SELECT 'raw_products', max(_loaded_at), 24, 48 FROM raw_products
    UNION ALL SELECT 'raw_payments', max(_loaded_at), 24, 48 FROM raw_payments
    UNION ALL SELECT 'raw_sessions', max(_loaded_at), 24, 48 FROM raw_sessions
    UNION ALL SELECT 'raw_reviews', max(_loaded_at), 24, 48 FROM raw_reviews
    UNION ALL SELECT 'raw_marketing_events', max(_fetched_at), 6, 24 FROM raw_marketing_events
) AS newest(source_table, max_loaded_at, warn_after_hours, error_after_hours)
