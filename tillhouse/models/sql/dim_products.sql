SELECT
    p.product_id, product_name, category, subcategory, sku, is_active, created_at, cost_price, retail_price,
    gross_margin_pct,
    -- The list price from which each tier starts.
    CASE
        WHEN retail_price >= 100 THEN 'premium' WHEN retail_price >= 50 THEN 'mid_range'
        WHEN retail_price >= 20 THEN 'value' ELSE 'budget'
    END AS price_tier,
    sold.* EXCLUDE (lines),
    (total_revenue - cost_price * total_units_sold)::DECIMAL(18, 2) AS total_gross_profit,
    -- The revenue from which each tier starts.
    CASE
        WHEN total_revenue >= 1000 THEN 'hero' WHEN total_revenue >= 500 THEN 'strong'
        WHEN total_revenue >= 100 THEN 'average' WHEN total_revenue > 0 THEN 'weak' ELSE 'no_sales'
    END AS performance_tier,
    lines > 0 AS has_been_ordered,
    rated.*,
    (avg_rating >= 4.5) IS TRUE AS is_top_rated,
    total_revenue >= 500 AND (avg_rating >= 3) IS NOT TRUE AS has_quality_alert
FROM stg_products AS p,
LATERAL (
    SELECT
        count(*) AS lines,
        count(DISTINCT order_id) AS times_ordered,
        ifnull(sum(quantity), 0)::BIGINT AS total_units_sold,
        ifnull(sum(line_total), 0)::DECIMAL(18, 2) AS total_revenue,
        ifnull(avg(unit_price), 0)::DECIMAL(28, 10)::DECIMAL(18, 6) AS avg_selling_price,
        ifnull(sum(item_discount), 0)::DECIMAL(18, 2) AS total_discounts_given,
        ifnull(avg(if(item_discount > 0, 100, 0)), 0)::DECIMAL(28, 10)::DECIMAL(18, 2) AS pct_orders_discounted
    FROM stg_order_items WHERE product_id = p.product_id
) AS sold,
LATERAL (
    SELECT
        count(*) AS review_count,
        avg(rating)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_rating,
        count(*) FILTER (rating = 5) AS five_star_count,
        count(*) FILTER (rating = 1) AS one_star_count,
        ifnull(avg(if(rating = 5, 100, if(rating = 1, -100, 0))), 0)::DECIMAL(28, 10)::DECIMAL(18, 2) AS review_score
    FROM stg_reviews WHERE product_id = p.product_id
) AS rated
