SELECT order_id, customer_id, order_date, order_status, payment_is_successful, payment_status, total_amount_collected
FROM fact_orders ANTI JOIN (SELECT order_id FROM stg_payments WHERE is_successful) USING (order_id)
WHERE order_status = 'delivered'
