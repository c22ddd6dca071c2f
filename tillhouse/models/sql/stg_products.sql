SELECT
    id AS product_id,
    trim(name, ' ') AS product_name,
    array_to_string(
        [upper(word[1]) || word[2:] FOR word IN regexp_extract_all(lower(trim(category, ' ')), word_shape)], ''
    ) AS category,
    array_to_string(
        [upper(word[1]) || word[2:] FOR word IN regexp_extract_all(lower(trim(subcategory, ' ')), word_shape)], ''
    ) AS subcategory,
    upper(trim(sku, ' ')) AS sku,
    (cost_cents * 0.01)::DECIMAL(18, 2) AS cost_price,
    (price_cents * 0.01)::DECIMAL(18, 2) AS retail_price,
    (100 - 100 * cost_cents / nullif(price_cents, 0))::DECIMAL(28, 10)::DECIMAL(18, 2) AS gross_margin_pct,
    lower(trim(is_active, ' ')) IS NOT DISTINCT FROM 'true' AS is_active,
    TRY_CAST(regexp_extract(created_at, '^\d{4}-\d\d-\d\d$') AS DATE) AS created_at,
    _loaded_at
FROM raw_products JOIN text_shapes ON true
