SELECT model, customer_id, count(*) FILTER (is_first_order) AS first_order_count
FROM (
    SELECT 'fact_orders' AS model, * FROM fact_orders
    UNION ALL SELECT 'fact_orders_incremental', * FROM fact_orders_incremental
)
GROUP BY ALL
HAVING first_order_count > 1
