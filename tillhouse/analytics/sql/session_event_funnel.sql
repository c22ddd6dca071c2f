SELECT
    session_id, events, viewed_at, carted_at, checkout_at, purchased_at,
    list_count([viewed_at, carted_at, checkout_at, purchased_at])::INT AS steps_reached
FROM (
    SELECT
        session_id, count(*) AS events,
        min(occurred_at) FILTER (event_type = 'page_view') AS viewed_at,
        list(occurred_at) FILTER (event_type = 'add_to_cart') AS carts,
        list(occurred_at) FILTER (event_type = 'checkout_started') AS checkouts,
        list(occurred_at) FILTER (event_type = 'purchase') AS purchases
    FROM stg_marketing_events WHERE session_id IS NOT NULL AND occurred_at IS NOT NULL GROUP BY session_id
),
LATERAL (SELECT list_min([moment FOR moment IN carts IF moment >= viewed_at]) AS carted_at),
LATERAL (SELECT list_min([moment FOR moment IN checkouts IF moment >= carted_at]) AS checkout_at),
LATERAL (SELECT list_min([moment FOR moment IN purchases IF moment >= checkout_at]) AS purchased_at)
