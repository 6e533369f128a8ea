-- uses: product_fact, segment_rules, segment_brand_names, segment_category_names, segment_match
-- The 100 users outside each segment whose profile is closest to the sum of its members' profiles.
WITH counts AS (
    SELECT user_id, coalesce('=' || brand_name, '') AS brand, coalesce('=' || category, '') AS kind, count(*)::DOUBLE AS n
    FROM product_fact WHERE user_id IS NOT NULL GROUP BY ALL
), profiles AS (
    SELECT user_id, brand, kind, n / sqrt(sum(n * n) OVER (PARTITION BY user_id)) AS weight FROM counts
), members AS (
    SELECT DISTINCT segment_id, user_id FROM segment_match WHERE user_id IS NOT NULL
), sums AS (
    SELECT segment_id, brand, kind, sum(weight) AS total FROM members JOIN profiles USING (user_id) GROUP BY ALL
), lengths AS (
    SELECT segment_id, sqrt(sum(total * total)) AS length FROM sums GROUP BY segment_id
), similar_users AS (
    SELECT segment_id, user_id, round(sum(weight * total) / any_value(length), 6) AS similarity
    FROM profiles JOIN sums USING (brand, kind) JOIN lengths USING (segment_id) GROUP BY segment_id, user_id
)
SELECT segment_id, user_id, row_number() OVER (PARTITION BY segment_id ORDER BY similarity DESC, user_id) AS rank, similarity
FROM similar_users ANTI JOIN members USING (segment_id, user_id)
WHERE similarity > 0
QUALIFY rank <= 100
