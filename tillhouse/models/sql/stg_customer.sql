SELECT
    id AS customer_id, first_name, last_name,
    first_name || ' ' || last_name AS full_name,
    lower(trim(email, ' ')) AS email,
    trim(phone, ' ') AS phone,
    upper(trim(country_code, ' ')) AS country_code,
    array_to_string(
        [upper(word[1]) || word[2:] FOR word IN regexp_extract_all(lower(trim(city, ' ')), word_shape)], ''
    ) AS city,
    TRY_CAST(regexp_extract(signup_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS signup_date,
    lower(trim(account_status, ' ')) AS account_status,
    nullif(trim(referral_code, ' '), '') AS referral_code,
    lower(trim(account_status, ' ')) IS NOT DISTINCT FROM 'active' AS is_active,
    _loaded_at
FROM raw_customers JOIN text_shapes ON true
