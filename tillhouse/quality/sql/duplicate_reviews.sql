SELECT
    review_id,
    min(review_id) OVER (PARTITION BY customer_id, product_id, order_id, rating, review_text) AS original_review_id,
    customer_id, product_id, rating
FROM stg_reviews
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY review_id > original_review_id
