SELECT
    cohort_month, cohort_size, months_since_first_order,
    count(DISTINCT customer_id) AS retained_customers,
    (100 * count(DISTINCT customer_id) / cohort_size)::DECIMAL(28, 10)::DECIMAL(18, 1) AS retention_rate_pct,
    order_month AS activity_month
FROM (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohort_orders)
GROUP BY cohort_month, cohort_size, months_since_first_order, order_month
