SELECT
    review_id, r.product_id, r.customer_id, r.order_id,
    CASE
        WHEN o.order_id IS NULL THEN 'no_such_order'
        WHEN (o.customer_id = r.customer_id) IS NOT TRUE THEN 'other_customer'
        WHEN NOT EXISTS (
            FROM stg_order_items WHERE order_id = r.order_id AND product_id = r.product_id
        ) THEN 'product_not_ordered'
        WHEN order_status = 'cancelled' THEN 'order_cancelled'
    END AS reason
FROM stg_reviews AS r LEFT JOIN orders_current AS o ON o.order_id = r.order_id
WHERE is_verified AND reason IS NOT NULL
