SELECT
    coupon_code, count(*) AS order_count, count(*) FILTER (is_first_order) AS first_orders,
    count(DISTINCT customer_id) AS customers,
    ifnull(sum(discount_amount), 0)::DECIMAL(18, 2) AS total_discount,
    sum(o.net_revenue)::DECIMAL(18, 2) AS net_revenue,
    count(customer_id) FILTER (next_date - order_date <= 90) AS reordered,
    (100 * reordered / order_count)::DECIMAL(28, 10)::DECIMAL(18, 1) AS reorder_rate_pct
FROM (
    SELECT *, lead(order_date) OVER (PARTITION BY customer_id ORDER BY customer_order_number) AS next_date
    FROM int_customer_orders
) AS o
GROUP BY coupon_code
