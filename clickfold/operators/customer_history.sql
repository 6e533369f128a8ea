-- Longest runs of equal contact data of every user, in order of time.
WITH cleaned AS (
    SELECT user_id, root_tstamp, root_id, user_name, user_last_name, address, phone,
           regexp_replace(lower(email), '^[\s\x0B]+|[\s\x0B]+$', '', 'g') AS email
    FROM user_entity WHERE user_id IS NOT NULL AND root_tstamp IS NOT NULL
), instants AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY user_id, root_tstamp
        ORDER BY root_id DESC NULLS LAST, email DESC NULLS LAST, address DESC NULLS LAST, phone DESC NULLS LAST,
                 user_name DESC NULLS LAST, user_last_name DESC NULLS LAST) = 1
), packed AS (
    SELECT *, to_json([user_name, user_last_name, email, address, phone])::VARCHAR AS contact FROM instants
), starts AS (
    SELECT * FROM packed
    QUALIFY contact IS DISTINCT FROM lag(contact) OVER (PARTITION BY user_id ORDER BY root_tstamp)
)
SELECT user_id, user_name, user_last_name, email, address, phone, root_tstamp AS valid_from,
       lead(root_tstamp) OVER (PARTITION BY user_id ORDER BY root_tstamp) AS valid_to
FROM starts
