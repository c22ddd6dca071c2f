SELECT
    order_id,
    if(s.order_id IS NULL, 'missing', if(f.order_id IS NULL, 'obsolete', 'stale')) AS drift,
    s.order_date AS stored_order_date, f.order_date AS fresh_order_date,
    s.order_status AS stored_order_status, f.order_status AS fresh_order_status,
    s.net_revenue AS stored_net_revenue, f.net_revenue AS fresh_net_revenue,
    s.customer_order_number AS stored_order_number, f.customer_order_number AS fresh_order_number,
    (ifnull(f.net_revenue, 0) - ifnull(s.net_revenue, 0))::DECIMAL(18, 2) AS revenue_gap
FROM fact_orders_incremental AS s FULL JOIN fact_orders AS f USING (order_id)
WHERE s.order_date IS DISTINCT FROM f.order_date
    OR s.order_status IS DISTINCT FROM f.order_status
    OR s.net_revenue IS DISTINCT FROM f.net_revenue
    OR s.customer_order_number IS DISTINCT FROM f.customer_order_number
