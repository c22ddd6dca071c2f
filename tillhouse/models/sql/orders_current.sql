-- Rows compare field by field, with null as the greatest value.
WITH raw_orders AS (
    SELECT * FROM raw_orders AS r QUALIFY row_number() OVER (PARTITION BY id ORDER BY row(_loaded_at, r) DESC) = 1
)
SELECT * FROM (${stg_orders})
