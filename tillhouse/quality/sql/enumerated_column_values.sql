-- One row per enumerated column, with all its values and the allowed ones.
SELECT * FROM (
    SELECT 'stg_customer', 'account_status', list(account_status::TEXT),
        'active churned suspended' FROM stg_customer
    UNION ALL SELECT 'stg_orders', 'order_status', list(order_status::TEXT),
        'pending placed shipped delivered returned cancelled' FROM stg_orders
    UNION ALL SELECT 'fact_orders', 'order_status', list(order_status::TEXT),
        'pending placed shipped delivered returned cancelled' FROM fact_orders
    UNION ALL SELECT 'stg_payments', 'payment_method', list(payment_method::TEXT),
        'credit_card paypal upi bank_transfer' FROM stg_payments
    UNION ALL SELECT 'stg_payments', 'payment_status', list(payment_status::TEXT),
        'pending success failed refunded' FROM stg_payments
    UNION ALL SELECT 'stg_sessions', 'channel', list(channel::TEXT),
        'organic paid_search email social direct' FROM stg_sessions
    UNION ALL SELECT 'stg_reviews', 'rating', list(rating::TEXT),
        '1 2 3 4 5' FROM stg_reviews
    UNION ALL SELECT 'stg_marketing_events', 'event_type', list(event_type::TEXT),
        'page_view add_to_cart checkout_started purchase email_open email_click wishlist_add search'
        FROM stg_marketing_events
    UNION ALL SELECT 'stg_reviews', 'sentiment', list(sentiment::TEXT),
        'positive neutral negative' FROM stg_reviews
    UNION ALL SELECT 'stg_marketing_events', 'event_category', list(event_category::TEXT),
        'awareness consideration intent conversion retention other' FROM stg_marketing_events
    UNION ALL SELECT 'dim_customers', 'customer_segment', list(customer_segment::TEXT),
        'vip loyal potential new' FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'customer_tier', list(customer_tier::TEXT),
        'gold silver bronze starter no_purchase' FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'churn_status', list(churn_status::TEXT),
        'churned at_risk active highly_active never_ordered' FROM dim_customers
    UNION ALL SELECT 'dim_products', 'performance_tier', list(performance_tier::TEXT),
        'hero strong average weak no_sales' FROM dim_products
    UNION ALL SELECT 'dim_products', 'price_tier', list(price_tier::TEXT),
        'premium mid_range value budget' FROM dim_products
    UNION ALL SELECT 'fact_orders', 'delivery_speed', list(delivery_speed::TEXT),
        'same_day fast standard slow' FROM fact_orders
) AS checked(model, column_name, found, allowed)
