SELECT
    source_name, batch_id, min(run_started_at) AS started_at, max(fetched_at) AS finished_at,
    count(*) AS pages, count(problem) AS bad_pages,
    sum(len(events))::BIGINT AS events_loaded,
    sum(len(events) - list_unique([json_extract_string(item, '$.event_id') FOR item IN events]))::BIGINT
        AS repeated_events,
    count(problem) = 0 AND bool_or(closes) AS succeeded,
    last(if(events = [], request_cursor, document ->> '$.meta.next_cursor') ORDER BY page_id) FILTER (closes)
        AS final_cursor
FROM (
    SELECT *, events = [] OR (document -> '$.meta.has_more')::TEXT IS DISTINCT FROM 'true' AS closes FROM judged_pages
)
GROUP BY source_name, batch_id
