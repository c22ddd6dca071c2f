SELECT
    order_month, category, count(DISTINCT order_id) AS order_count,
    ifnull(sum(quantity), 0)::BIGINT AS units,
    ifnull(sum(line_total), 0)::DECIMAL(18, 2) AS revenue,
    ifnull(sum(line_total - cost_price * quantity), 0)::DECIMAL(18, 2) AS gross_profit,
    min(unit_price) AS min_selling_price, max(unit_price) AS max_selling_price,
    (100 * revenue / nullif(sum(revenue) OVER (PARTITION BY order_month), 0))
        ::DECIMAL(28, 10)::DECIMAL(18, 2) AS revenue_share_pct
FROM stg_order_items JOIN completed_orders USING (order_id) LEFT JOIN stg_products USING (product_id)
GROUP BY order_month, category
