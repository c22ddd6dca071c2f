SELECT order_id, o.customer_id, created_at, order_total, account_status, city, valid_from
FROM orders_current AS o
LEFT JOIN snap_customer_status AS v
    ON v.customer_id = o.customer_id AND valid_from <= created_at AND created_at < ifnull(valid_to, 'infinity')
