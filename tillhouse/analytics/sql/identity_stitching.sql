WITH RECURSIVE links AS (
    SELECT anonymous_id, customer_id FROM raw_sessions WHERE anonymous_id <> ''
    UNION SELECT anonymous_id, customer_id FROM raw_marketing_events WHERE anonymous_id <> ''
), reachable(anonymous_id, customer_id) AS (
    SELECT * FROM links
    UNION
    SELECT there.anonymous_id, reachable.customer_id
    FROM reachable
    JOIN links AS here USING (anonymous_id)
    JOIN links AS there ON there.customer_id = here.customer_id AND here.customer_id >= reachable.customer_id
), browsers AS (
    SELECT anonymous_id, min(customer_id) AS household_id FROM reachable GROUP BY anonymous_id
), sizes AS (
    SELECT household_id, count(DISTINCT customer_id) AS customers, count(DISTINCT anonymous_id) AS devices
    FROM browsers JOIN links USING (anonymous_id) GROUP BY household_id
)
SELECT anonymous_id, household_id, ifnull(customers, 0) AS household_customers, ifnull(devices, 1) AS household_browsers
FROM browsers LEFT JOIN sizes USING (household_id)
