SELECT * FROM orders_current
