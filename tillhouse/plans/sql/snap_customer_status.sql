SELECT
    customer_id, full_name, email, country_code, city, account_status, is_active, signup_date,
    _loaded_at AS source_loaded_at,
    md5(customer_id || '-' || extracted_at) AS scd_id,
    extracted_at AS updated_at, extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to
FROM (
    SELECT *, [account_status, city, email] AS tracked FROM extracted_customers
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY extracted_at)
)
