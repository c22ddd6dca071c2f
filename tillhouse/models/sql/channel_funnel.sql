SELECT
    channel,
    count(*) AS total_sessions,
    count(*) FILTER (did_convert) AS converted_sessions,
    (100 * converted_sessions / total_sessions)::DECIMAL(28, 10)::DECIMAL(18, 1) AS conversion_rate_pct,
    avg(session_duration_seconds)::DECIMAL(28, 10)::DECIMAL(18, 0)::BIGINT AS avg_session_duration_secs,
    ifnull(sum(net_revenue), 0)::DECIMAL(18, 2) AS total_revenue,
    (avg(order_total) FILTER (did_convert))::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_order_value,
    (total_revenue / total_sessions)::DECIMAL(28, 10)::DECIMAL(18, 2) AS revenue_per_session,
    count(DISTINCT o.customer_id) AS unique_customers,
    count(*) FILTER (is_first_order) AS new_customers_acquired,
    (100 * new_customers_acquired / nullif(converted_sessions, 0))
        ::DECIMAL(28, 10)::DECIMAL(18, 1) AS pct_new_customer_orders,
    count(*) FILTER (device_type = 'mobile') AS mobile_sessions,
    count(*) FILTER (device_type = 'desktop') AS desktop_sessions,
    (100 * mobile_sessions / total_sessions)::DECIMAL(28, 10)::DECIMAL(18, 1) AS mobile_pct
FROM stg_sessions LEFT JOIN completed_orders AS o USING (order_id)
GROUP BY channel
