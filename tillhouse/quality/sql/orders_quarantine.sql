SELECT order_id, customer_id, order_date, order_status, order_total, concat_ws(
    ',',
    if(customer_id IS NULL, 'no_customer', if(c.id IS NULL, 'unknown_customer', NULL)),
    if(order_status IN ('pending', 'placed', 'shipped', 'delivered', 'returned', 'cancelled'), NULL, 'bad_status'),
    if(order_date IS NULL, 'no_date', NULL),
    if(order_total IS NULL, 'no_total', if(order_total < 0, 'negative_total', NULL))
) AS reasons
FROM orders_current LEFT JOIN raw_customers AS c ON c.id = customer_id
WHERE reasons <> ''
