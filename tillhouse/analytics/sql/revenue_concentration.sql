SELECT
    customer_id, lifetime_value,
    row_number() OVER ranking AS value_rank,
    (sum(lifetime_value) OVER ranking)::DECIMAL(18, 2) AS cumulative_value,
    (100 * cumulative_value / sum(lifetime_value) OVER ())::DECIMAL(28, 10)::DECIMAL(18, 4) AS cumulative_revenue_pct,
    (100 * value_rank / count(*) OVER ())::DECIMAL(28, 10)::DECIMAL(18, 4) AS cumulative_customer_pct
FROM dim_customers
WHERE lifetime_value > 0
WINDOW ranking AS (ORDER BY lifetime_value DESC, customer_id)
