SELECT
    id AS review_id, product_id, customer_id, order_id, rating,
    nullif(trim(review_text, ' '), '') AS review_text,
    if(rating > 3, 'positive', if(rating = 3, 'neutral', 'negative')) AS sentiment,
    TRY_CAST(regexp_extract(submitted_at, '^\d{4}-\d\d-\d\d$') AS DATE) AS submitted_at,
    lower(trim(is_verified, ' ')) IS NOT DISTINCT FROM 'true' AS is_verified,
    _loaded_at
FROM raw_reviews
