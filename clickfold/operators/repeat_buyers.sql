-- uses: segment_match
-- Per saved segment: buyers, and buyers with checkouts in more than one calendar month.
WITH m AS (
    SELECT DISTINCT segment_id, user_id, date_trunc('month', interaction_date) AS month
    FROM segment_match WHERE action = 'checkout' AND user_id IS NOT NULL
), u AS (SELECT segment_id, user_id, count(*) AS months FROM m GROUP BY segment_id, user_id),
c AS (SELECT segment_id, count(*) AS buyers, count(*) FILTER (WHERE months > 1) AS repeat_buyers FROM u GROUP BY segment_id)
SELECT s.segment_id, CAST(coalesce(c.buyers, 0) AS BIGINT) AS buyers, CAST(coalesce(c.repeat_buyers, 0) AS BIGINT) AS repeat_buyers,
       CASE WHEN coalesce(c.buyers, 0) = 0 THEN 0.0 ELSE CAST(c.repeat_buyers AS DOUBLE) / c.buyers END AS repeat_share
FROM saved_segment s LEFT JOIN c ON c.segment_id = s.segment_id
