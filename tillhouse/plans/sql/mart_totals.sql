SELECT model, row_count, ifnull(total, 0)::DECIMAL(18, 2) AS control_total
FROM (
    SELECT 'dim_customers', count(*), sum(lifetime_value) FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*), sum(total_revenue) FROM dim_products
    UNION ALL SELECT 'fact_orders', count(*), sum(net_revenue) FROM fact_orders
    UNION ALL SELECT 'agg_revenue_daily', count(*), sum(net_revenue) FROM agg_revenue_daily
    UNION ALL SELECT 'agg_cohort_retention', count(*), sum(retained_customers) FROM agg_cohort_retention
    UNION ALL SELECT 'agg_customer_ltv', count(*), sum(total_ltv) FROM agg_customer_ltv
    UNION ALL SELECT 'agg_funnel_conversion', count(*), sum(total_revenue) FROM agg_funnel_conversion
) AS totals(model, row_count, total)
