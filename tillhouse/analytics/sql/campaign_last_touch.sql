SELECT order_id, o.customer_id, net_revenue, campaign_id, event_id, occurred_at AS touched_at
FROM int_orders_enriched AS o
LEFT JOIN (SELECT * FROM stg_marketing_events WHERE campaign_id IS NOT NULL) AS e
    ON e.customer_id = o.customer_id AND occurred_at BETWEEN created_at - INTERVAL 168 HOURS AND created_at
WHERE is_completed_order
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY occurred_at DESC, event_id DESC) = 1
