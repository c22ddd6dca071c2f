SELECT
    product_id, count(DISTINCT order_id) AS received_orders,
    count(DISTINCT order_id) FILTER (is_returned) AS returned_orders,
    (100 * returned_orders / received_orders)::DECIMAL(28, 10)::DECIMAL(18, 2) AS return_rate_pct,
    ifnull(sum(quantity) FILTER (is_returned), 0)::BIGINT AS returned_units,
    ifnull(sum(line_total) FILTER (is_returned), 0)::DECIMAL(18, 2) AS returned_value
FROM stg_order_items JOIN orders_current USING (order_id)
WHERE product_id IS NOT NULL AND order_status IN ('delivered', 'returned')
GROUP BY product_id
