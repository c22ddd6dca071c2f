SELECT model, column_name, bad_value, count(*) AS occurrences
FROM (SELECT model, column_name, allowed, unnest(found) AS bad_value FROM enumerated_column_values)
WHERE NOT list_contains(string_split(allowed, ' '), bad_value)
GROUP BY ALL
