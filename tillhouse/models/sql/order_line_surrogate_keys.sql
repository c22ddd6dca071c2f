SELECT
    order_item_id, order_id, product_id,
    md5(order_id || '-' || product_id || '-' || order_item_id) AS line_key,
    md5(order_id || '-' || product_id) AS order_product_key
FROM stg_order_items
