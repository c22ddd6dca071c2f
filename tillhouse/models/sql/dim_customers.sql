SELECT
    customer_id, full_name, email, country_code, city, customer_lifespan_days, referral_code,
    referral_code IS NOT NULL AS is_referred,
    signup_date, account_status, is_active,
    ((SELECT run_date FROM run_clock) - signup_date)::INT AS days_as_member,
    year(signup_date)::INT AS signup_year,
    date_trunc('month', signup_date)::DATE AS signup_month,
    total_orders, completed_orders, returned_orders, has_ever_ordered, first_order_date, most_recent_order_date,
    days_since_last_order, lifetime_value, avg_order_value, highest_order_value, return_rate_pct, coupon_usage_pct,
    customer_segment, ltv_quartile,
    -- The lifetime value from which each tier starts.
    CASE
        WHEN lifetime_value >= 400 THEN 'gold' WHEN lifetime_value >= 200 THEN 'silver'
        WHEN lifetime_value >= 50 THEN 'bronze' WHEN lifetime_value > 0 THEN 'starter' ELSE 'no_purchase'
    END AS customer_tier,
    -- The days without an order from which each status starts.
    CASE
        WHEN days_since_last_order >= 90 THEN 'churned' WHEN days_since_last_order >= 60 THEN 'at_risk'
        WHEN days_since_last_order >= 30 THEN 'active' WHEN days_since_last_order < 30 THEN 'highly_active'
        ELSE 'never_ordered'
    END AS churn_status,
    (days_since_last_order >= 90) IS TRUE AS is_churning,
    preferred_payment_method, review_count, avg_rating_given,
    review_count >= 3 AS is_active_reviewer
FROM int_customer_lifetime
