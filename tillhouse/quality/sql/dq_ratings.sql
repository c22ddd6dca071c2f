SELECT id AS review_id, product_id, customer_id, rating FROM raw_reviews WHERE ifnull(rating, 0) NOT IN (1, 2, 3, 4, 5)
