SELECT model, column_name, total_rows, total_rows - filled AS null_rows
FROM (
    SELECT 'stg_customer', 'customer_id', count(*), count(customer_id) FROM stg_customer
    UNION ALL SELECT 'stg_customer', 'email', count(*), count(email) FROM stg_customer
    UNION ALL SELECT 'stg_customer', 'account_status', count(*), count(account_status) FROM stg_customer
    UNION ALL SELECT 'stg_customer', 'signup_date', count(*), count(signup_date) FROM stg_customer
    UNION ALL SELECT 'stg_customer', 'country_code', count(*), count(country_code) FROM stg_customer
    UNION ALL SELECT 'stg_orders', 'order_id', count(*), count(order_id) FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'customer_id', count(*), count(customer_id) FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'order_status', count(*), count(order_status) FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'order_total', count(*), count(order_total) FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'order_date', count(*), count(order_date) FROM stg_orders
    UNION ALL SELECT 'stg_order_items', 'order_item_id', count(*), count(order_item_id) FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'order_id', count(*), count(order_id) FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'product_id', count(*), count(product_id) FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'quantity', count(*), count(quantity) FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'unit_price', count(*), count(unit_price) FROM stg_order_items
    UNION ALL SELECT 'stg_products', 'product_id', count(*), count(product_id) FROM stg_products
    UNION ALL SELECT 'stg_products', 'sku', count(*), count(sku) FROM stg_products
    UNION ALL SELECT 'stg_products', 'retail_price', count(*), count(retail_price) FROM stg_products
    UNION ALL SELECT 'stg_products', 'category', count(*), count(category) FROM stg_products
    UNION ALL SELECT 'stg_products', 'is_active', count(*), count(is_active) FROM stg_products
    UNION ALL SELECT 'stg_payments', 'payment_id', count(*), count(payment_id) FROM stg_payments
    UNION ALL SELECT 'stg_payments', 'order_id', count(*), count(order_id) FROM stg_payments
    UNION ALL SELECT 'stg_payments', 'payment_method', count(*), count(payment_method) FROM stg_payments
    UNION ALL SELECT 'stg_payments', 'payment_status', count(*), count(payment_status) FROM stg_payments
    UNION ALL SELECT 'stg_payments', 'payment_amount', count(*), count(payment_amount) FROM stg_payments
    UNION ALL SELECT 'stg_sessions', 'session_id', count(*), count(session_id) FROM stg_sessions
    UNION ALL SELECT 'stg_sessions', 'channel', count(*), count(channel) FROM stg_sessions
    UNION ALL SELECT 'stg_sessions', 'device_type', count(*), count(device_type) FROM stg_sessions
    UNION ALL SELECT 'stg_sessions', 'did_convert', count(*), count(did_convert) FROM stg_sessions
    UNION ALL SELECT 'stg_reviews', 'review_id', count(*), count(review_id) FROM stg_reviews
    UNION ALL SELECT 'stg_reviews', 'product_id', count(*), count(product_id) FROM stg_reviews
    UNION ALL SELECT 'stg_reviews', 'customer_id', count(*), count(customer_id) FROM stg_reviews
    UNION ALL SELECT 'stg_reviews', 'rating', count(*), count(rating) FROM stg_reviews
    UNION ALL SELECT 'stg_reviews', 'sentiment', count(*), count(sentiment) FROM stg_reviews
    UNION ALL SELECT 'stg_marketing_events', 'event_id', count(*), count(event_id) FROM stg_marketing_events
    UNION ALL SELECT 'stg_marketing_events', 'event_type', count(*), count(event_type) FROM stg_marketing_events
    UNION ALL SELECT 'stg_marketing_events', 'occurred_at', count(*), count(occurred_at) FROM stg_marketing_events
    UNION ALL SELECT 'stg_marketing_events', 'event_category', count(*), count(event_category) FROM stg_marketing_events
    UNION ALL SELECT 'dim_customers', 'customer_id', count(*), count(customer_id) FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'full_name', count(*), count(full_name) FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'email', count(*), count(email) FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'customer_segment', count(*), count(customer_segment) FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'customer_tier', count(*), count(customer_tier) FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'churn_status', count(*), count(churn_status) FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'lifetime_value', count(*), count(lifetime_value) FROM dim_customers
    UNION ALL SELECT 'dim_products', 'product_id', count(*), count(product_id) FROM dim_products
    UNION ALL SELECT 'dim_products', 'sku', count(*), count(sku) FROM dim_products
    UNION ALL SELECT 'fact_orders', 'order_id', count(*), count(order_id) FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'customer_id', count(*), count(customer_id) FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'order_date', count(*), count(order_date) FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'order_status', count(*), count(order_status) FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'net_revenue', count(*), count(net_revenue) FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'is_first_order', count(*), count(is_first_order) FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'loaded_at', count(*), count(loaded_at) FROM fact_orders
    UNION ALL SELECT 'agg_revenue_daily', 'order_date', count(*), count(order_date) FROM agg_revenue_daily
    UNION ALL SELECT 'agg_revenue_daily', 'net_revenue', count(*), count(net_revenue) FROM agg_revenue_daily
    UNION ALL SELECT 'agg_cohort_retention', 'cohort_month', count(*), count(cohort_month) FROM agg_cohort_retention
    UNION ALL SELECT 'agg_cohort_retention', 'months_since_first_order', count(*), count(months_since_first_order)
        FROM agg_cohort_retention
    UNION ALL SELECT 'agg_cohort_retention', 'retention_rate_pct', count(*), count(retention_rate_pct)
        FROM agg_cohort_retention
    UNION ALL SELECT 'agg_funnel_conversion', 'channel', count(*), count(channel) FROM agg_funnel_conversion
    UNION ALL SELECT 'agg_customer_ltv', 'customer_segment', count(*), count(customer_segment) FROM agg_customer_ltv
    UNION ALL SELECT 'country_codes', 'country_code', count(*), count(country_code) FROM country_codes
    UNION ALL SELECT 'tax_rates', 'country_code', count(*), count(country_code) FROM tax_rates
    UNION ALL SELECT 'tax_rates', 'tax_rate_pct', count(*), count(tax_rate_pct) FROM tax_rates
) AS counts(model, column_name, total_rows, filled)
