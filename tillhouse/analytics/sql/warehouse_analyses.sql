SELECT analysis, row_count, ifnull(total, 0)::DECIMAL(18, 2) AS control_total
FROM (
    SELECT * FROM stored_fact_analyses
    UNION ALL SELECT 'revenue_concentration', count(*), sum(lifetime_value) FROM revenue_concentration
    UNION ALL SELECT 'top_products_per_category', count(*), sum(total_revenue) FROM top_products_per_category
    UNION ALL SELECT 'payment_method_performance', count(*), sum(recovered_failures) FROM payment_method_performance
    UNION ALL SELECT 'account_status_transitions', count(*), sum(customers) FROM account_status_transitions
    UNION ALL SELECT 'fact_orders_drift', count(*), sum(revenue_gap) FROM fact_orders_drift
) AS totals(analysis, row_count, total)
