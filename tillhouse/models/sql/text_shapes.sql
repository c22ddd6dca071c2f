-- The shape of readable time text, and of a word together with the break that ends it.
SELECT
    '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z?)?$' AS time_shape,
    '(?:[^[:space:][:punct:]]|[''`=])*[[:space:][:punct:]]?' AS word_shape
