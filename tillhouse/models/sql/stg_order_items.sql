SELECT
    id AS order_item_id, order_id, product_id, quantity,
    (unit_price_cents * 0.01)::DECIMAL(18, 2) AS unit_price,
    (discount_cents * 0.01)::DECIMAL(18, 2) AS item_discount,
    (unit_price * quantity - item_discount)::DECIMAL(18, 2) AS line_total,
    _loaded_at
FROM raw_order_items AS r
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row(_loaded_at, r) DESC) = 1
