SELECT model, column_name, orphan[1] AS row_id, orphan[2] AS missing_id
FROM (SELECT model, column_name, unnest(found) AS orphan FROM orphaned_rows)
