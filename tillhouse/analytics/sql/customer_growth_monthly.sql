WITH active AS (
    SELECT DISTINCT customer_id, cohort_month, order_month FROM cohort_orders WHERE order_month IS NOT NULL
), a_month_ago AS (
    SELECT customer_id, (order_month + INTERVAL 1 MONTH)::DATE AS order_month, true AS was_active FROM active
)
SELECT
    order_month,
    count(cohort_month) AS active_customers,
    count(*) FILTER (cohort_month = order_month) AS new_customers,
    count(*) FILTER (cohort_month < order_month AND was_active) AS retained_customers,
    count(*) FILTER (cohort_month < order_month AND was_active IS NULL) AS returning_customers,
    if(
        order_month + INTERVAL 1 MONTH <= (SELECT run_at FROM run_clock), count(*) FILTER (cohort_month IS NULL), NULL
    ) AS lapsed_customers
FROM active FULL JOIN a_month_ago USING (customer_id, order_month)
GROUP BY order_month
HAVING active_customers > 0 OR lapsed_customers IS NOT NULL
