SELECT order_id, order_total, total_amount_collected, (total_amount_collected - order_total)::DECIMAL(18, 2) AS overage
FROM fact_orders WHERE payment_is_successful AND overage > 1
