-- uses: segment_match
-- Per saved segment and calendar month: distinct contact tuples and distinct buyers.
WITH m AS (SELECT *, CAST(date_trunc('month', interaction_date) AS DATE) AS first_day FROM segment_match),
c AS (SELECT segment_id, first_day, count(*) AS customers
      FROM (SELECT DISTINCT segment_id, first_day, user_full_name, email, phone, address FROM m) d
      GROUP BY segment_id, first_day),
b AS (SELECT segment_id, first_day, count(DISTINCT user_id) AS buyers FROM m WHERE action = 'checkout'
      GROUP BY segment_id, first_day)
SELECT c.segment_id, c.first_day AS month, CAST(c.customers AS BIGINT) AS customers,
       CAST(coalesce(b.buyers, 0) AS BIGINT) AS buyers
FROM c LEFT JOIN b ON b.segment_id = c.segment_id AND b.first_day = c.first_day
