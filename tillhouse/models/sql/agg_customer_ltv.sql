SELECT
    customer_segment, customer_tier, country_code,
    count(*) AS customer_count,
    count(*) FILTER (has_ever_ordered) AS ordering_customers,
    count(*) FILTER (is_churning) AS churning_customers,
    count(*) FILTER (is_active) AS active_customers,
    sum(lifetime_value)::DECIMAL(18, 2) AS total_ltv,
    avg(lifetime_value)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_ltv,
    min(lifetime_value) AS min_ltv, max(lifetime_value) AS max_ltv,
    avg(c.avg_order_value)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_order_value,
    avg(total_orders)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_orders_per_customer,
    avg(return_rate_pct)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_return_rate,
    avg(coupon_usage_pct)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_coupon_usage,
    avg(days_since_last_order)::DECIMAL(28, 10)::DECIMAL(18, 0)::BIGINT AS avg_days_since_last_order,
    avg(if(is_churning, 100, 0))::DECIMAL(28, 10)::DECIMAL(18, 1) AS churn_rate_pct,
    (100 * total_ltv / (SELECT sum(lifetime_value) FILTER (lifetime_value > 0) FROM dim_customers))
        ::DECIMAL(28, 10)::DECIMAL(18, 2) AS pct_of_total_revenue
FROM dim_customers AS c
GROUP BY customer_segment, customer_tier, country_code
