SELECT order_id, customer_id, order_date, order_total, subtotal, discount_amount FROM fact_orders WHERE order_total < 0
