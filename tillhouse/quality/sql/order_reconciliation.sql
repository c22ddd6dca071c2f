SELECT
    order_id, order_status, order_total,
    (subtotal - items_subtotal)::DECIMAL(18, 2) AS lines_gap,
    (order_total - subtotal + discount_amount - tax_amount)::DECIMAL(18, 2) AS header_gap,
    if(has_successfull_payment = 1, total_collected - order_total, NULL)::DECIMAL(18, 2) AS payment_gap
FROM int_orders_enriched
WHERE lines_gap <> 0 OR header_gap <> 0 OR payment_gap <> 0
