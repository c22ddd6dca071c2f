WITH numbered AS (
    SELECT
        order_id, payment_amount AS charge_amount,
        count(*) OVER alike AS charges, row_number() OVER alike - 1 AS repeats
    FROM stg_payments WHERE is_successful AND payment_amount > 0
    WINDOW alike AS (PARTITION BY order_id, payment_amount)
), claims AS (
    SELECT * FROM int_orders_enriched JOIN numbered USING (order_id)
    WHERE repeats > 0 AND net_revenue - repeats * charge_amount >= order_total
)
SELECT
    order_id, customer_id, order_total, net_revenue, charge_amount, charges,
    sum(charge_amount)::DECIMAL(18, 2) AS refundable
FROM claims
WHERE net_revenue - repeats * charge_amount - order_total >= (
    SELECT coalesce(sum(larger.charge_amount), 0) FROM claims AS larger
    WHERE larger.order_id = claims.order_id AND larger.charge_amount > claims.charge_amount
)
GROUP BY ALL
