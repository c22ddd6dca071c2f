-- One row per column that must be unique, with all its values.
SELECT * FROM (
    SELECT 'stg_customer', 'customer_id', list(customer_id::TEXT) FROM stg_customer
    UNION ALL SELECT 'stg_customer', 'email', list(email::TEXT) FROM stg_customer
    UNION ALL SELECT 'dim_customers', 'customer_id', list(customer_id::TEXT) FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'email', list(email::TEXT) FROM dim_customers
    UNION ALL SELECT 'stg_products', 'product_id', list(product_id::TEXT) FROM stg_products
    UNION ALL SELECT 'stg_products', 'sku', list(sku::TEXT) FROM stg_products
    UNION ALL SELECT 'dim_products', 'product_id', list(product_id::TEXT) FROM dim_products
    UNION ALL SELECT 'dim_products', 'sku', list(sku::TEXT) FROM dim_products
    UNION ALL SELECT 'stg_orders', 'order_id', list(order_id::TEXT) FROM stg_orders
    UNION ALL SELECT 'fact_orders', 'order_id', list(order_id::TEXT) FROM fact_orders
    UNION ALL SELECT 'stg_order_items', 'order_item_id', list(order_item_id::TEXT) FROM stg_order_items
    UNION ALL SELECT 'stg_payments', 'payment_id', list(payment_id::TEXT) FROM stg_payments
    UNION ALL SELECT 'stg_sessions', 'session_id', list(session_id::TEXT) FROM stg_sessions
    UNION ALL SELECT 'stg_reviews', 'review_id', list(review_id::TEXT) FROM stg_reviews
    UNION ALL SELECT 'stg_marketing_events', 'event_id', list(event_id::TEXT) FROM stg_marketing_events
    UNION ALL SELECT 'agg_revenue_daily', 'order_date', list(order_date::TEXT) FROM agg_revenue_daily
    UNION ALL SELECT 'agg_funnel_conversion', 'channel', list(channel::TEXT) FROM agg_funnel_conversion
    UNION ALL SELECT 'country_codes', 'country_code', list(country_code::TEXT) FROM country_codes
    UNION ALL SELECT 'tax_rates', 'country_code', list(country_code::TEXT) FROM tax_rates
) AS checked(model, column_name, found)
