-- The order fact as a run on 1 October 2024 built it from what had landed by then.
WITH run_clock AS (SELECT TIMESTAMP '2024-10-01 12:00:00' AS run_at, run_at::DATE AS run_date),
raw_customers AS (SELECT * FROM raw_customers WHERE _loaded_at < (SELECT run_at FROM run_clock)),
raw_orders AS (SELECT * FROM raw_orders WHERE _loaded_at < (SELECT run_at FROM run_clock)),
raw_order_items AS (SELECT * FROM raw_order_items WHERE _loaded_at < (SELECT run_at FROM run_clock)),
raw_payments AS (SELECT * FROM raw_payments WHERE _loaded_at < (SELECT run_at FROM run_clock))
SELECT * FROM (${fact_orders})
