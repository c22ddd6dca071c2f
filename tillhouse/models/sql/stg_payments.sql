SELECT
    id AS payment_id, order_id,
    lower(trim(payment_method, ' ')) AS payment_method,
    lower(trim(status, ' ')) AS payment_status,
    upper(trim(currency, ' ')) AS currency,
    (amount_cents * 0.01)::DECIMAL(18, 2) AS payment_amount,
    TRY_CAST(regexp_extract(processed_at, time_shape) AS TIMESTAMP) AS processed_at,
    nullif(trim(gateway_ref, ' '), '') AS gateway_ref,
    (payment_status = 'success') IS TRUE AS is_successful,
    (payment_status = 'refunded') IS TRUE AS is_refunded,
    _loaded_at
FROM raw_payments JOIN text_shapes ON true
