-- Each event on a good page, with its place there.
SELECT
    page_id, event_index,
    event ->> 'event_id' AS event_id,
    event ->> 'event_type' AS event_type,
    TRY_CAST(event ->> 'customer_id' AS BIGINT) AS customer_id,
    event ->> 'anonymous_id' AS anonymous_id,
    event ->> 'session_id' AS session_id,
    event ->> 'occurred_at' AS occurred_at,
    ifnull(event ->> 'properties', '{}') AS properties,
    event ->> '$.properties.page_url' AS page_url,
    TRY_CAST(event ->> '$.properties.product_id' AS BIGINT) AS product_id,
    event ->> '$.properties.campaign_id' AS campaign_id,
    event ->> '$.properties.email_subject' AS email_subject,
    TRY_CAST(event ->> '$.properties.revenue_cents' AS BIGINT) AS revenue_cents,
    batch_id AS _batch_id,
    if(request_cursor <> '', request_cursor, '0') AS _source_cursor,
    fetched_at AS _fetched_at
FROM (SELECT *, unnest(events) AS event, unnest(range(len(events)))::INT AS event_index FROM judged_pages)
