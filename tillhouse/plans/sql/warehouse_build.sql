SELECT model, 'staging' AS layer, row_count, ifnull(total, 0)::DECIMAL(18, 2) AS control_total
FROM (
    SELECT 'stg_customer', count(*), sum(is_active::INT) FROM stg_customer
    UNION ALL SELECT 'stg_orders', count(*), sum(order_total) FROM stg_orders
    UNION ALL SELECT 'stg_order_items', count(*), sum(line_total) FROM stg_order_items
    UNION ALL SELECT 'stg_payments', count(*), sum(payment_amount) FROM stg_payments
    UNION ALL SELECT 'stg_products', count(*), sum(retail_price) FROM stg_products
    UNION ALL SELECT 'stg_reviews', count(*), sum(rating) FROM stg_reviews
    UNION ALL SELECT 'stg_sessions', count(*), sum(session_duration_seconds) FROM stg_sessions
    UNION ALL SELECT 'stg_marketing_events', count(*), sum(revenue) FROM stg_marketing_events
) AS totals(model, row_count, total)
UNION ALL
SELECT model, 'marts', row_count, control_total FROM mart_totals
