SELECT
    order_id, customer_id, o.order_date,
    date_trunc('month', o.order_date)::DATE AS order_month,
    date_trunc('quarter', o.order_date)::DATE AS order_quarter,
    date_trunc('year', o.order_date)::DATE AS order_year,
    strftime(o.order_date, '%a') AS order_day_of_week,
    (isodow(o.order_date) > 5) IS TRUE AS is_weekend_order,
    order_status, fulfilment_status, is_completed_order, is_returned, is_voided, coupon_code,
    coupon_code IS NOT NULL AS has_coupon,
    customer_name, customer_email, o.country_code, customer_signup_date, customer_account_status, days_since_signup,
    customer_order_number, is_first_order, previous_order_date, days_since_previous_order, customer_segment,
    customer_tier, churn_status, is_referred, o.order_total, subtotal, discount_amount, tax_amount, net_revenue,
    item_count, total_units, items_subtotal, items_discount_total,
    primary_payment_method AS payment_method, primary_payment_status AS payment_status,
    payment_is_successful, payment_is_refunded, total_payment_attempts, total_amount_collected,
    total_amount_refunded, net_amount_collected, failed_attempt_count, had_payment_retry, is_fully_paid,
    minutes_to_payment_success, days_to_resolution,
    -- The most days that each speed allows.
    CASE
        WHEN days_to_resolution <= 1 THEN 'same_day' WHEN days_to_resolution <= 3 THEN 'fast'
        WHEN days_to_resolution <= 7 THEN 'standard' ELSE 'slow'
    END AS delivery_speed,
    (SELECT run_at FROM run_clock) AS loaded_at
FROM int_customer_orders AS o
JOIN int_payment_rollups USING (order_id)
LEFT JOIN dim_customers USING (customer_id)
