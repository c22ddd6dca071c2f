SELECT check_name, model, column_name, failures, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'dq_not_null', model, column_name, null_rows FROM dq_not_null
    UNION ALL SELECT 'dq_unique', model, column_name, count(bad_value)
        FROM (SELECT model, column_name FROM unique_column_values) NATURAL LEFT JOIN dq_unique GROUP BY ALL
    UNION ALL SELECT 'dq_accepted_values', model, column_name, count(bad_value)
        FROM (SELECT model, column_name FROM enumerated_column_values) NATURAL LEFT JOIN dq_accepted_values GROUP BY ALL
    UNION ALL SELECT 'dq_relationships', model, column_name, ifnull(len(found), 0) FROM orphaned_rows
    UNION ALL SELECT 'dq_customer_lifespan', 'dim_customers', '', offending_customers FROM dq_customer_lifespan
    UNION ALL SELECT 'dq_ratings', 'stg_reviews', '', count(*) FROM dq_ratings
    UNION ALL SELECT 'dq_one_first_order', 'fact_orders', '', count(*)
        FROM dq_one_first_order WHERE model = 'fact_orders'
    UNION ALL SELECT 'dq_delivered_has_payment', 'fact_orders', '', count(*) FROM dq_delivered_has_payment
    UNION ALL SELECT 'dq_order_total', 'fact_orders', '', count(*) FROM dq_order_total
    UNION ALL SELECT 'dq_payment_overage', 'fact_orders', '', count(*) FROM dq_payment_overage
    UNION ALL SELECT 'dq_net_revenue', 'fact_orders', '', count(*) FROM dq_net_revenue
) AS results(check_name, model, column_name, failures)
