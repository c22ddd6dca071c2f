-- The analyses that read the order fact, over the fact as two scheduled runs leave it.
WITH fact_orders AS (SELECT * FROM fact_orders_incremental)
SELECT 'cohort_revenue_curves', count(*), sum(cumulative_revenue) FROM (${cohort_revenue_curves})
UNION ALL SELECT 'category_sales_monthly', count(*), sum(gross_profit) FROM (${category_sales_monthly})
UNION ALL SELECT 'regional_tax_report', count(*), sum(tax_expected) FROM (${regional_tax_report})
UNION ALL SELECT 'channel_funnel', count(*), sum(total_revenue) FROM (${channel_funnel})
