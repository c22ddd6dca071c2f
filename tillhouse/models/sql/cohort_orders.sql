-- The completed orders of customers who have a cohort.
SELECT
    customer_id, order_month, net_revenue,
    min(order_month) OVER (PARTITION BY customer_id) AS cohort_month,
    date_diff('month', cohort_month, order_month)::INT AS months_since_first_order
FROM completed_orders
WHERE customer_id IS NOT NULL
QUALIFY cohort_month IS NOT NULL
