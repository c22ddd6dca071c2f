WITH RECURSIVE contacts AS (
    SELECT customer_id, nullif(email, '') AS email, nullif(regexp_replace(phone, '\D', '', 'g'), '') AS phone
    FROM stg_customer
), alike AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM contacts AS a JOIN contacts AS b USING (email)
    UNION SELECT a.customer_id, b.customer_id FROM contacts AS a JOIN contacts AS b USING (phone)
), linked AS (
    SELECT one, other FROM alike
    UNION SELECT linked.one, alike.other FROM linked JOIN alike ON linked.other = alike.one
)
SELECT one AS customer_id, min(other) AS primary_customer_id, count(*) AS accounts
FROM linked GROUP BY one HAVING accounts > 1
