SELECT * FROM fact_orders WHERE is_completed_order
