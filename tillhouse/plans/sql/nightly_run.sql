WITH raw_marketing_events AS (FROM raw_marketing_events UNION ALL FROM ingest_events),
raw_customer_extracts AS (
    SELECT * FROM raw_customer_extracts WHERE extracted_at < (SELECT run_at FROM run_clock)
    UNION ALL SELECT *, (SELECT run_at FROM run_clock) FROM raw_customers
), source_rows(source_table, row_count) AS (
    SELECT 'raw_customers', count(*) FROM raw_customers
    UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
    UNION ALL SELECT 'raw_order_items', count(*) FROM raw_order_items
    UNION ALL SELECT 'raw_products', count(*) FROM raw_products
    UNION ALL SELECT 'raw_payments', count(*) FROM raw_payments
    UNION ALL SELECT 'raw_sessions', count(*) FROM raw_sessions
    UNION ALL SELECT 'raw_reviews', count(*) FROM raw_reviews
    UNION ALL SELECT 'raw_marketing_events', count(*) FROM raw_marketing_events
)
SELECT
    'ingest' AS step, source_name AS item,
    if(last(succeeded ORDER BY started_at, batch_id), 'pass', 'fail') AS status,
    sum(events_loaded)::BIGINT AS row_count, NULL::DECIMAL(18, 2) AS control_total,
    max(started_at) FILTER (succeeded) AS latest_at
FROM loader_runs GROUP BY source_name
UNION ALL
SELECT 'freshness', source_table, status, row_count, NULL, max_loaded_at
FROM (${source_freshness}) JOIN source_rows USING (source_table)
UNION ALL SELECT 'seed', 'country_codes', 'pass', count(*), NULL, NULL FROM country_codes
UNION ALL SELECT 'seed', 'tax_rates', 'pass', count(*), NULL, NULL FROM tax_rates
UNION ALL SELECT 'snapshot', 'snap_customer_status', 'pass', count(*), NULL, NULL FROM (${snap_customer_status})
UNION ALL SELECT 'build', model, 'pass', row_count, control_total, NULL FROM (${warehouse_build})
UNION ALL
SELECT 'check', model, if(sum(failures) > 0, 'fail', 'pass'), sum(failures)::BIGINT, NULL, NULL
FROM (${quality_suite}) GROUP BY model
