SELECT page_id, source_name, batch_id, fetched_at, problem FROM judged_pages WHERE problem IS NOT NULL
