WITH seen AS (
    SELECT DISTINCT coalesce('c:' || customer_id, 'a:' || nullif(anonymous_id, '')) AS visitor, event_id, occurred_at
    FROM fetched_events WHERE visitor IS NOT NULL AND occurred_at IS NOT NULL
), paused AS (
    SELECT *, occurred_at - lag(occurred_at) OVER (PARTITION BY visitor ORDER BY occurred_at) AS pause FROM seen
), numbered AS (
    SELECT *, sum(if(pause > INTERVAL 30 MINUTES, 1, 0)) OVER (PARTITION BY visitor ORDER BY occurred_at) AS visit
    FROM paused
)
SELECT visitor, min(occurred_at) AS started_at, max(occurred_at) AS ended_at, count(*) AS events
FROM numbered GROUP BY visitor, visit
