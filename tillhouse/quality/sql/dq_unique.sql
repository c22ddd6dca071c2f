SELECT model, column_name, bad_value, count(*) AS occurrences
FROM (SELECT model, column_name, unnest(found) AS bad_value FROM unique_column_values)
GROUP BY ALL
HAVING count(bad_value) > 1
