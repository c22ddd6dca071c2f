WITH arrivals(source_table, arrived_at) AS (
    SELECT 'raw_customers', _loaded_at FROM raw_customers
    UNION ALL SELECT 'raw_orders', _loaded_at FROM raw_orders
    UNION ALL SELECT 'raw_order_items', _loaded_at FROM raw_order_items
    UNION ALL SELECT 'raw_products', _loaded_at FROM raw_products
    UNION ALL SELECT 'raw_payments', _loaded_at FROM raw_payments
    UNION ALL SELECT 'raw_sessions', _loaded_at FROM raw_sessions
    UNION ALL SELECT 'raw_reviews', _loaded_at FROM raw_reviews
    UNION ALL SELECT 'raw_marketing_events', _fetched_at FROM raw_marketing_events
), days AS (
    SELECT source_table, arrived_at::DATE AS load_date, count(*) AS landed
    FROM arrivals WHERE arrived_at IS NOT NULL GROUP BY ALL
)
SELECT
    source_table, load_date, landed AS landed_rows,
    (load_date - last_date - 1)::INT AS silent_days_before,
    if(load_date - first_date >= 28, recent / 28, NULL)::DECIMAL(28, 10)::DECIMAL(18, 1) AS usual_rows,
    CASE
        WHEN usual_rows IS NULL THEN 'unknown' WHEN landed * 3 < usual_rows THEN 'low'
        WHEN landed > usual_rows * 3 THEN 'high' ELSE 'normal'
    END AS volume
FROM days AS today,
LATERAL (
    SELECT
        min(load_date) AS first_date, max(load_date) AS last_date,
        ifnull(sum(if(today.load_date - load_date <= 28, landed, 0)), 0) AS recent
    FROM days WHERE source_table = today.source_table AND load_date < today.load_date
)
