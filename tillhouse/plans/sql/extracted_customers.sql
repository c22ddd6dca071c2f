-- Each customer in each extract, cleaned. The extract's time passes through staging as part of the id.
WITH raw_customers AS (
    SELECT DISTINCT * REPLACE ({'id': id, 'extracted_at': extracted_at} AS id) FROM raw_customer_extracts
)
SELECT * REPLACE (c.customer_id.id AS customer_id), c.customer_id.extracted_at FROM (${stg_customer}) AS c
