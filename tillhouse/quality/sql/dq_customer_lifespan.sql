SELECT
    count(*) AS checked_customers, count(*) FILTER (customer_lifespan_days < 0) AS offending_customers,
    min(customer_lifespan_days) AS min_lifespan_days, max(customer_lifespan_days) AS max_lifespan_days
FROM dim_customers
