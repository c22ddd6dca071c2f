WITH nearest AS (
    SELECT
        e.event_id, e.customer_id, campaign_id, occurred_at, revenue, order_id, order_total, is_voided,
        (revenue - order_total)::DECIMAL(18, 2) AS revenue_gap
    FROM stg_marketing_events AS e
    LEFT JOIN orders_current AS o
        ON e.customer_id = o.customer_id
        AND created_at BETWEEN occurred_at - INTERVAL 1 HOUR AND occurred_at + INTERVAL 1 HOUR
    WHERE event_type = 'purchase'
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY abs(epoch_us(created_at) - epoch_us(occurred_at)), order_id
    ) = 1
)
SELECT * EXCLUDE (is_voided), CASE
    WHEN customer_id IS NULL OR occurred_at IS NULL THEN 'unidentified'
    WHEN order_id IS NULL THEN 'no_order'
    WHEN row_number() OVER (PARTITION BY order_id ORDER BY occurred_at, event_id) > 1 THEN 'repeat'
    WHEN is_voided THEN 'voided'
    WHEN revenue_gap = 0 THEN 'agrees'
    ELSE 'differs'
END AS outcome
FROM nearest
