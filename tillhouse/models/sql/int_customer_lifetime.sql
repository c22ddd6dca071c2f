WITH weighed AS (
    SELECT *, count(successfull_payment_method) OVER (PARTITION BY customer_id, successfull_payment_method) AS uses
    FROM int_orders_enriched WHERE NOT is_voided
), buyers AS (
    SELECT
        customer_id, count(*) AS placed, count(*) FILTER (is_completed_order) AS completed,
        count(*) FILTER (is_returned) AS returned, count(coupon_code) AS with_coupon,
        sum(net_revenue) AS worth, max(net_revenue) AS best, min(order_date) AS since, max(order_date) AS till,
        first(successfull_payment_method ORDER BY uses DESC, successfull_payment_method) AS favourite,
        ntile(4) OVER (ORDER BY sum(net_revenue), customer_id NULLS LAST) AS quartile
    FROM weighed GROUP BY customer_id
)
SELECT
    customer_id, full_name, email, country_code, city, signup_date, account_status, is_active, referral_code,
    ifnull(placed, 0) AS total_orders, ifnull(completed, 0) AS completed_orders, ifnull(returned, 0) AS returned_orders,
    ifnull(worth, 0)::DECIMAL(18, 2) AS lifetime_value,
    ifnull(worth / placed, 0)::DECIMAL(28, 10)::DECIMAL(18, 6) AS avg_order_value,
    ifnull(best, 0)::DECIMAL(18, 2) AS highest_order_value,
    since AS first_order_date, till AS most_recent_order_date, ifnull(till - since, 0)::INT AS customer_lifespan_days,
    ifnull(100 * returned / placed, 0)::DECIMAL(28, 10)::DECIMAL(18, 2) AS return_rate_pct,
    favourite AS preferred_payment_method,
    ifnull(100 * with_coupon / placed, 0)::DECIMAL(28, 10)::DECIMAL(18, 2) AS coupon_usage_pct,
    ((SELECT run_date FROM run_clock) - till)::INT AS days_since_last_order,
    placed IS NOT NULL AS has_ever_ordered,
    CASE quartile WHEN 4 THEN 'vip' WHEN 3 THEN 'loyal' WHEN 2 THEN 'potential' ELSE 'new' END AS customer_segment,
    quartile::INT AS ltv_quartile,
    ifnull(written, 0) AS review_count,
    stars::DECIMAL(28, 10)::DECIMAL(18, 6) AS avg_rating_given
FROM stg_customer
LEFT JOIN buyers USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS written, avg(rating) AS stars FROM stg_reviews GROUP BY ALL
) USING (customer_id)
