WITH bound AS (SELECT max(order_date) - 30 FROM earlier_fact_orders),
newer AS (SELECT * FROM fact_orders WHERE order_date > (FROM bound))
SELECT * FROM earlier_fact_orders ANTI JOIN newer USING (order_id) WHERE (order_date > (FROM bound)) IS NOT TRUE
UNION ALL
SELECT * FROM newer
