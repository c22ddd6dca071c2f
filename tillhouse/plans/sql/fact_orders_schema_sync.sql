SELECT
    order_id, customer_id, order_date, order_total, net_revenue, loaded_at,
    if(loaded_at = run_at, payment_method, NULL) AS payment_method,
    if(loaded_at = run_at, delivery_speed, NULL) AS delivery_speed
FROM fact_orders_incremental JOIN run_clock ON true
