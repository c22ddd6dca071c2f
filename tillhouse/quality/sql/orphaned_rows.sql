-- One row per relationship, with the id and key of each child row that has no parent.
SELECT * FROM (
    SELECT 'stg_orders', 'customer_id', list([order_id, customer_id]) FILTER (customer_id IS NOT NULL)
        FROM stg_orders ANTI JOIN stg_customer USING (customer_id)
    UNION ALL SELECT 'stg_reviews', 'customer_id', list([review_id, customer_id]) FILTER (customer_id IS NOT NULL)
        FROM stg_reviews ANTI JOIN stg_customer USING (customer_id)
    UNION ALL SELECT 'stg_order_items', 'order_id', list([order_item_id, order_id]) FILTER (order_id IS NOT NULL)
        FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
    UNION ALL SELECT 'stg_payments', 'order_id', list([payment_id, order_id]) FILTER (order_id IS NOT NULL)
        FROM stg_payments ANTI JOIN stg_orders USING (order_id)
    UNION ALL SELECT 'stg_order_items', 'product_id', list([order_item_id, product_id]) FILTER (product_id IS NOT NULL)
        FROM stg_order_items ANTI JOIN stg_products USING (product_id)
    UNION ALL SELECT 'stg_reviews', 'product_id', list([review_id, product_id]) FILTER (product_id IS NOT NULL)
        FROM stg_reviews ANTI JOIN stg_products USING (product_id)
    UNION ALL SELECT 'fact_orders', 'customer_id', list([order_id, customer_id]) FILTER (customer_id IS NOT NULL)
        FROM fact_orders ANTI JOIN dim_customers USING (customer_id)
) AS checked(model, column_name, found)
