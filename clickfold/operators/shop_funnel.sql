-- uses: product_fact
-- The four shop-wide funnel stages.
WITH c AS (
    SELECT count(*) AS s1, count(*) FILTER (WHERE action = 'view') AS s2,
           count(*) FILTER (WHERE action = 'add') AS s3, count(*) FILTER (WHERE action = 'checkout') AS s4
    FROM product_fact
)
SELECT 1 AS stage, 'Website visit' AS stage_name, s1 AS events FROM c UNION ALL
SELECT 2, 'View product', s2 FROM c UNION ALL
SELECT 3, 'Add to cart/wishlist', s3 FROM c UNION ALL
SELECT 4, 'Checkout', s4 FROM c
