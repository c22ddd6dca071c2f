SELECT
    order_date, order_month, order_quarter, order_year,
    order_date - (isodow(order_date) - 1)::INT AS order_week,
    order_day_of_week AS day_name,
    count(*) AS total_orders, count(order_id) AS order_count,
    count(*) FILTER (is_returned) AS returned_orders,
    count(*) FILTER (customer_order_number = 1) AS first_orders,
    count(*) FILTER (customer_order_number > 1) AS repeat_orders,
    count(coupon_code) AS coupon_orders,
    sum(order_total)::DECIMAL(18, 2) AS gross_revenue,
    sum(o.net_revenue)::DECIMAL(18, 2) AS net_revenue,
    sum(discount_amount)::DECIMAL(18, 2) AS total_discounts,
    sum(tax_amount)::DECIMAL(18, 2) AS total_tax,
    sum(total_amount_refunded)::DECIMAL(18, 2) AS total_refunds,
    avg(order_total)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_order_value,
    avg(total_units)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_items_per_order,
    sum(if(is_first_order, o.net_revenue, 0))::DECIMAL(18, 2) AS new_customer_revenue,
    sum(if(is_first_order, 0, o.net_revenue))::DECIMAL(18, 2) AS repeat_customer_revenue,
    count(DISTINCT customer_id) AS unique_customers, count(DISTINCT country_code) AS unique_countries,
    count(*) FILTER (payment_method = 'upi') AS upi_orders,
    count(*) FILTER (payment_method = 'credit_card') AS credit_card_orders,
    count(*) FILTER (payment_method = 'paypal') AS paypal_orders,
    count(*) FILTER (had_payment_retry) AS retry_orders,
    avg(days_to_resolution)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_days_to_resolution,
    (sum(sum(o.net_revenue)) OVER month_so_far)::DECIMAL(18, 2) AS running_revenue_mtd,
    (sum(count(*)) OVER month_so_far)::BIGINT AS running_orders_mtd,
    (avg(sum(o.net_revenue)) OVER seven)::DECIMAL(28, 10)::DECIMAL(18, 2) AS revenue_7day_avg
FROM completed_orders AS o
GROUP BY order_date, order_month, order_quarter, order_year, order_day_of_week
WINDOW
    month_so_far AS (PARTITION BY order_month ORDER BY order_date),
    seven AS (ORDER BY order_date NULLS LAST ROWS 6 PRECEDING)
