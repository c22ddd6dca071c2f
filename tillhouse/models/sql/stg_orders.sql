SELECT
    id AS order_id, customer_id,
    coalesce(
        try_strptime(regexp_extract(order_date, '^\d{4}(-\d\d-|/\d\d/)\d\d$'), ['%Y-%m-%d', '%Y/%m/%d']),
        try_strptime(regexp_extract(order_date, '^\d\d(-\d\d-|/\d\d/)\d{4}$'), ['%d-%m-%Y', '%m/%d/%Y'])
    )::DATE AS order_date,
    TRY_CAST(regexp_extract(created_at, time_shape) AS TIMESTAMP) AS created_at,
    TRY_CAST(regexp_extract(updated_at, time_shape) AS TIMESTAMP) AS updated_at,
    lower(trim(status, ' ')) AS order_status,
    shipping_address, billing_address,
    nullif(trim(coupon_code, ' '), '') AS coupon_code,
    (subtotal_cents * 0.01)::DECIMAL(18, 2) AS subtotal,
    (discount_cents * 0.01)::DECIMAL(18, 2) AS discount_amount,
    (tax_cents * 0.01)::DECIMAL(18, 2) AS tax_amount,
    (total_cents * 0.01)::DECIMAL(18, 2) AS order_total,
    (order_status IN ('cancelled', 'returned')) IS TRUE AS is_voided,
    (order_status = 'returned') IS TRUE AS is_returned,
    _loaded_at
FROM raw_orders JOIN text_shapes ON true
