SELECT
    order_id, customer_id, order_date, order_status, fulfilment_status, is_voided, order_total, subtotal,
    discount_amount, tax_amount, net_revenue, item_count, items_subtotal, items_discount_total, total_units,
    payment_attempt_count, has_successfull_payment, has_refund, successfull_payment_method, total_collected,
    total_refunded, is_completed_order, is_returned, coupon_code, days_to_resolution,
    count(*) OVER so_far AS customer_order_number,
    customer_order_number = 1 AS is_first_order,
    lag(order_date) OVER so_far AS previous_order_date,
    (order_date - previous_order_date)::INT AS days_since_previous_order,
    (sum(net_revenue) OVER so_far)::DECIMAL(18, 2) AS running_lifetime_value,
    count(*) FILTER (is_completed_order) OVER so_far AS running_completed_order_count,
    full_name AS customer_name, email AS customer_email, country_code, signup_date AS customer_signup_date,
    account_status AS customer_account_status,
    (order_date - signup_date)::INT AS days_since_signup,
    o._loaded_at
FROM int_orders_enriched AS o LEFT JOIN stg_customer USING (customer_id)
WHERE NOT is_voided
WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
