SELECT
    order_id, order_total, order_date, p.* EXCLUDE (order_id),
    (total_amount_collected >= order_total) IS TRUE AS is_fully_paid,
    (total_payment_attempts > 1) IS TRUE AS had_payment_retry,
    _loaded_at
FROM orders_current LEFT JOIN payments_by_order AS p USING (order_id)
