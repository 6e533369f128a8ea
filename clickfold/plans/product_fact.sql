-- The 30-column product fact: inner join of the five entity tables on the event id,
-- calendar parts in UTC, hour shifted by 7 without wrapping, strict yyyy-MM-dd production date.
SELECT u.user_id, u.address, u.email, u.phone,
       u.user_name || ' ' || u.user_last_name AS user_full_name,
       p.product_id, p.brand_name, p.category, p.gender, p.price, p.product_name,
       CASE WHEN regexp_full_match(p.production_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(p.production_date AS DATE) END AS production_date,
       p.rating, p.size, p.total_reviews,
       e.root_id AS root_id_event, timezone('UTC', e.root_tstamp) AS root_tstamp, e.action, e.target,
       CAST(timezone('UTC', e.root_tstamp) AS DATE) AS interaction_date,
       CAST(year(timezone('UTC', e.root_tstamp)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', e.root_tstamp)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', e.root_tstamp)) AS INTEGER) AS day_in_month,
       CAST(dayofweek(timezone('UTC', e.root_tstamp)) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(timezone('UTC', e.root_tstamp)) + 7 AS INTEGER) AS hour_of_day,
       d.device_name, d.agent_name, d.operating_system_name,
       g.latitude, g.longitude
FROM user_entity u
JOIN product_entity p ON p.root_id = u.root_id
JOIN product_event e ON e.root_id = u.root_id
JOIN device_context d ON d.root_id = u.root_id
JOIN geo_context g ON g.root_id = u.root_id
