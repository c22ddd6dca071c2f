SELECT order_id, customer_id, order_date, net_revenue, order_status, total_amount_refunded, total_amount_collected
FROM completed_orders WHERE net_revenue < 0
