WITH fact_orders AS (SELECT * FROM fact_orders_incremental)
SELECT * FROM (${mart_totals})
