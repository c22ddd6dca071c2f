SELECT
    channels.*,
    ifnull(total_events, 0) AS total_marketing_events, ifnull(page_views, 0) AS total_page_views,
    ifnull(add_to_carts, 0) AS total_add_to_carts, ifnull(checkouts_started, 0) AS total_checkouts_started,
    ifnull(purchases, 0) AS total_purchases_from_events, ifnull(api_revenue, 0) AS api_tracked_revenue,
    ifnull(add_to_cart_rate, 0) AS add_to_cart_rate, ifnull(checkout_conversion_rate, 0) AS checkout_conversion_rate
FROM channel_funnel AS channels LEFT JOIN campaign_funnel ON lower(channel) = lower(campaign_id)
