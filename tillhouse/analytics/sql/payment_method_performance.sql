SELECT
    date_trunc('month', processed_at)::DATE AS payment_month, payment_method, count(*) AS attempts,
    count(*) FILTER (is_successful) AS successes,
    count(*) FILTER (payment_status = 'failed') AS failures,
    count(*) FILTER (is_refunded) AS refunds,
    (100 * successes / nullif(successes + failures, 0))::DECIMAL(28, 10)::DECIMAL(18, 1) AS success_rate_pct,
    count(*) FILTER (payment_status = 'failed' AND succeeds_later) AS recovered_failures,
    ifnull(sum(payment_amount) FILTER (is_successful), 0)::DECIMAL(18, 2) AS amount_collected,
    ifnull(sum(payment_amount) FILTER (is_refunded), 0)::DECIMAL(18, 2) AS amount_refunded
FROM (
    SELECT *, EXISTS (
        FROM stg_payments WHERE order_id = p.order_id AND is_successful AND processed_at > p.processed_at
    ) AS succeeds_later
    FROM stg_payments AS p
)
GROUP BY payment_month, payment_method
