SELECT
    category, (row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id))::INT AS sales_rank,
    product_id, product_name, total_revenue, total_units_sold, avg_rating, has_quality_alert
FROM dim_products WHERE total_revenue > 0 QUALIFY sales_rank <= 10
