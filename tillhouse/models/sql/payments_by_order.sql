-- Each order's primary payment beside the totals of all its payments.
SELECT
    order_id,
    payment_id AS primary_payment_id, payment_method AS primary_payment_method,
    payment_status AS primary_payment_status, payment_amount AS primary_payment_amount,
    processed_at AS primary_processed_at, is_successful AS payment_is_successful, is_refunded AS payment_is_refunded,
    count(*) OVER whole AS total_payment_attempts,
    (sum(if(is_successful, payment_amount, 0)) OVER whole)::DECIMAL(18, 2) AS total_amount_collected,
    (sum(if(is_refunded, payment_amount, 0)) OVER whole)::DECIMAL(18, 2) AS total_amount_refunded,
    count(*) FILTER (payment_status = 'failed') OVER whole AS failed_attempt_count,
    min(processed_at) OVER whole AS first_attempt_at,
    max(processed_at) OVER whole AS last_attempt_at,
    date_diff('minute', first_attempt_at, max(processed_at) FILTER (is_successful) OVER whole)
        AS minutes_to_payment_success,
    (total_amount_collected - total_amount_refunded)::DECIMAL(18, 2) AS net_amount_collected
FROM stg_payments
WHERE order_id IS NOT NULL
WINDOW whole AS (PARTITION BY order_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY list_position(['success', 'refunded', 'pending', 'failed'], payment_status) NULLS LAST,
        processed_at NULLS LAST, payment_id
)
