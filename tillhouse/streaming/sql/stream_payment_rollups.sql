SELECT
    order_id, primary_payment_id, primary_payment_method, primary_payment_status, total_payment_attempts,
    failed_attempt_count, total_amount_collected, total_amount_refunded, net_amount_collected, first_attempt_at,
    last_attempt_at, minutes_to_payment_success, total_payment_attempts > 1 AS had_payment_retry
FROM payments_by_order
