WITH offsets AS (
    SELECT cohort_month, cohort_size, unnest(range(max(months_since_first_order) + 1))::INT AS age
    FROM agg_cohort_retention GROUP BY cohort_month, cohort_size
)
SELECT
    cohort_month, age AS months_since_first_order, cohort_size,
    sum(if(o.months_since_first_order = age, o.net_revenue, 0))::DECIMAL(18, 2) AS net_revenue,
    sum(o.net_revenue)::DECIMAL(18, 2) AS cumulative_revenue,
    (cumulative_revenue / cohort_size)::DECIMAL(28, 10)::DECIMAL(18, 2) AS cumulative_revenue_per_customer
FROM offsets JOIN cohort_orders AS o USING (cohort_month)
WHERE o.months_since_first_order <= age
GROUP BY cohort_month, age, cohort_size
