-- Each landed page with what is wrong with it, if anything, and otherwise its events.
WITH documents AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM raw_event_pages
), judged AS (
    SELECT *, CASE
        WHEN ifnull(body, '') = '' THEN 'no_body'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' OR json_type(document, '$.data') <> 'ARRAY' THEN 'malformed'
        WHEN len([
            item FOR item IN json_extract(document, '$.data[*]')
            IF list_count(json_extract_string(item, ['$.event_id', '$.event_type', '$.occurred_at'])) < 3
                OR item IS NULL
        ]) > 0 THEN 'incomplete_event'
    END AS problem
    FROM documents
)
SELECT *, if(problem IS NULL, json_extract(document, '$.data[*]'), []) AS events FROM judged
