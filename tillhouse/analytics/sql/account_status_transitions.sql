WITH spells AS (
    SELECT * FROM snap_customer_status
    QUALIFY [account_status] IS DISTINCT FROM lag([account_status]) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT
    later.valid_from AS changed_at, earlier.account_status AS from_status, later.account_status AS to_status,
    count(*) AS customers,
    avg(later.valid_from::DATE - earlier.valid_from::DATE)::DECIMAL(28, 10)::DECIMAL(18, 1) AS avg_days_in_status
FROM spells AS later
ASOF JOIN spells AS earlier ON later.customer_id = earlier.customer_id AND later.valid_from > earlier.valid_from
GROUP BY ALL
