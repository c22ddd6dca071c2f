WITH newer AS (SELECT * FROM fact_orders WHERE order_date > (SELECT max(order_date) FROM earlier_fact_orders))
SELECT * FROM earlier_fact_orders ANTI JOIN newer USING (order_id)
UNION ALL
SELECT * FROM newer
