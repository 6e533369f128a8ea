-- uses: product_fact, search_fact
-- Users who searched shoes, dresses or coats in 2024 but bought none of them since.
SELECT user_id, count(*) AS searches, max(root_tstamp) AS last_search
FROM search_fact s
WHERE user_id IS NOT NULL AND CAST(root_tstamp AS DATE) > DATE '2024-01-01' AND category IN ('shoes', 'dresses', 'coats')
  AND NOT EXISTS (SELECT 1 FROM product_fact p WHERE p.user_id = s.user_id AND p.action = 'checkout'
                  AND p.interaction_date > DATE '2024-01-01' AND p.category IN ('shoes', 'dresses', 'coats'))
GROUP BY user_id
