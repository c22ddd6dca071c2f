SELECT
    event_month,
    nullif(lower(trim(document ->> '$.device', ' ')), '') AS device,
    nullif(upper(trim(document ->> '$.country', ' ')), '') AS country_code,
    count(*) AS events, count(customer_id) AS known_events, count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(revenue)::DECIMAL(18, 2) AS revenue
FROM (SELECT *, if(json_valid(properties), properties, NULL)::JSON AS document FROM stg_marketing_events)
GROUP BY ALL
