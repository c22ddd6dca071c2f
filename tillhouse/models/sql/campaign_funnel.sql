SELECT
    campaign_id, event_month,
    count(*) AS total_events, count(DISTINCT customer_id) AS unique_customers,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
    count(*) FILTER (event_type = 'checkout_started') AS checkouts_started,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(revenue)::DECIMAL(18, 2) AS api_revenue,
    (100 * add_to_carts / nullif(page_views, 0))::DECIMAL(28, 10)::DECIMAL(18, 1) AS add_to_cart_rate,
    (100 * purchases / nullif(checkouts_started, 0))::DECIMAL(28, 10)::DECIMAL(18, 1) AS checkout_conversion_rate
FROM stg_marketing_events
GROUP BY campaign_id, event_month
HAVING campaign_id IS NOT NULL
