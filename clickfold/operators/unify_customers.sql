-- Accounts joined over shared emails and phones; customer_id is the smallest account of the group.
WITH RECURSIVE contacts AS (
    SELECT DISTINCT user_id, nullif(regexp_replace(lower(email), '^[\s\x0B]+|[\s\x0B]+$', '', 'g'), '') AS email,
           nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone
    FROM (SELECT user_id, email, phone FROM user_entity UNION ALL SELECT id, email, phone FROM user_doc)
    WHERE user_id IS NOT NULL
), linked AS (
    SELECT a.user_id AS a, b.user_id AS b FROM contacts a JOIN contacts b USING (email)
    UNION SELECT a.user_id, b.user_id FROM contacts a JOIN contacts b USING (phone)
    UNION SELECT user_id, user_id FROM contacts
), reached AS (
    SELECT a, b FROM linked
    UNION SELECT r.a, l.b FROM reached r JOIN linked l ON r.b = l.a WHERE l.a != l.b
), grouped AS (
    SELECT a AS user_id, min(b) AS customer_id FROM reached GROUP BY a
)
SELECT user_id, customer_id, count(*) OVER (PARTITION BY customer_id) AS accounts FROM grouped
