SELECT DISTINCT event_id, session_id, occurred_at AS checkout_at
FROM fetched_events AS checkout
WHERE event_type = 'checkout_started' AND session_id IS NOT NULL AND occurred_at IS NOT NULL AND NOT EXISTS (
    FROM fetched_events
    WHERE event_type = 'purchase' AND session_id = checkout.session_id
        AND occurred_at BETWEEN checkout.occurred_at AND checkout.occurred_at + INTERVAL 60 MINUTES
)
