WITH arrivals AS (
    SELECT order_id, _loaded_at FROM orders_current UNION ALL SELECT order_id, _loaded_at FROM stg_payments
), delays AS (
    SELECT max(arrivals._loaded_at)::DATE - order_date AS days
    FROM orders_current JOIN arrivals USING (order_id) GROUP BY order_id, order_date
)
SELECT
    greatest(days, 0)::INT AS delay_days, count(*) AS orders,
    (100 * sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER ())::DECIMAL(28, 10)::DECIMAL(18, 2)
        AS covered_pct
FROM delays WHERE days IS NOT NULL GROUP BY delay_days
