-- Each search paired with every user row of the same event id.
SELECT u.root_id AS root_id_user, u.user_id, u.user_name, u.user_last_name, u.email, u.address, u.phone,
       s.root_id AS root_id_search, timezone('UTC', s.root_tstamp) AS root_tstamp, s.brand, s.category, s.gender, s.max_price,
       s.min_production_date, s.search_text, s.match_product
FROM user_entity u JOIN search_context s ON s.root_id = u.root_id
