-- Every fetch of every event, cleaned.
SELECT
    event_id,
    lower(trim(event_type, ' ')) AS event_type,
    customer_id, anonymous_id, session_id,
    parsed_time AS occurred_at,
    date_trunc('month', parsed_time)::TIMESTAMP AS event_month,
    if(customer_id IS NULL, 'anonymous', 'known') AS customer_type,
    nullif(trim(page_url, ' '), '') AS page_url,
    product_id,
    nullif(trim(COLUMNS('campaign_id|email_subject'), ' '), '') AS "\0",
    coalesce(revenue_cents * 0.01, 0)::DECIMAL(18, 2) AS revenue,
    properties,
    coalesce(MAP {
        'page_view': 'awareness', 'search': 'awareness', 'add_to_cart': 'consideration',
        'wishlist_add': 'consideration', 'checkout_started': 'intent', 'purchase': 'conversion',
        'email_open': 'retention', 'email_click': 'retention'
    }[sent.event_type], 'other') AS event_category,
    _fetched_at, _batch_id
FROM (
    SELECT *, TRY_CAST(regexp_extract(occurred_at, time_shape) AS TIMESTAMP) AS parsed_time
    FROM raw_marketing_events JOIN text_shapes ON true
) AS sent
