SELECT
    o.order_id, customer_id, order_date, created_at, updated_at, order_status, is_returned, is_voided, coupon_code,
    subtotal, discount_amount, tax_amount, order_total, lines.*, paid.*,
    (total_collected - total_refunded)::DECIMAL(18, 2) AS net_revenue,
    coalesce(MAP {
        'delivered': 'fulfilled', 'shipped': 'in_transit', 'returned': 'returned', 'cancelled': 'cancelled',
        'pending': 'pending'
    }[order_status], 'unknown') AS fulfilment_status,
    (coalesce(updated_at::DATE, order_date) - order_date)::INT AS days_to_resolution,
    (order_status = 'delivered' AND has_successfull_payment > has_refund) IS TRUE AS is_completed_order,
    _loaded_at
FROM orders_current AS o,
LATERAL (
    SELECT
        count(*) AS item_count,
        coalesce(sum(quantity), 0)::BIGINT AS total_units,
        coalesce(sum(line_total), 0)::DECIMAL(18, 2) AS items_subtotal,
        coalesce(sum(item_discount), 0)::DECIMAL(18, 2) AS items_discount_total
    FROM stg_order_items WHERE order_id = o.order_id
) AS lines,
LATERAL (
    SELECT
        count(*) AS payment_attempt_count,
        (bool_or(is_successful) IS TRUE)::INT AS has_successfull_payment,
        (bool_or(is_refunded) IS TRUE)::INT AS has_refund,
        min(payment_method) FILTER (is_successful) AS successfull_payment_method,
        coalesce(sum(payment_amount) FILTER (is_successful), 0)::DECIMAL(18, 2) AS total_collected,
        coalesce(sum(payment_amount) FILTER (is_refunded), 0)::DECIMAL(18, 2) AS total_refunded
    FROM stg_payments WHERE order_id = o.order_id
) AS paid
