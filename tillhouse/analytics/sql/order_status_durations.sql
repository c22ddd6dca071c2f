WITH entered AS (
    SELECT DISTINCT ON (order_id, order_status)
        order_id, order_status, updated_at AS entered_at, _loaded_at,
        list_position(['pending', 'placed', 'shipped', 'delivered', 'returned', 'cancelled'], order_status) AS stage
    FROM stg_orders WHERE order_status IS NOT NULL AND updated_at IS NOT NULL ORDER BY updated_at, _loaded_at
), moves AS (
    SELECT
        order_status AS from_status, lead(order_status) OVER life AS to_status,
        date_diff('second', entered_at, lead(entered_at) OVER life) AS seconds
    FROM entered WINDOW life AS (PARTITION BY order_id ORDER BY entered_at, _loaded_at, stage, order_status)
)
SELECT
    from_status, to_status, count(*) AS orders,
    (avg(seconds) / 3600)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_hours,
    (max(seconds) / 3600)::DECIMAL(28, 10)::DECIMAL(18, 2) AS max_hours
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
