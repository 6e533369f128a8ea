-- uses: product_fact
-- The ten products that share most daily baskets with each product.
WITH items AS (
    SELECT DISTINCT user_id, interaction_date, product_id FROM product_fact
    WHERE action = 'checkout' AND user_id IS NOT NULL AND product_id IS NOT NULL
), pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS shared_baskets
    FROM items a JOIN items b USING (user_id, interaction_date) WHERE a.product_id != b.product_id GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_baskets DESC, partner_id) AS rank FROM pairs
)
SELECT r.product_id, partner_id, CAST(rank AS INTEGER) AS rank, shared_baskets, baskets, shared_baskets / baskets AS share
FROM ranked r JOIN (SELECT product_id, count(*) AS baskets FROM items GROUP BY product_id) USING (product_id)
WHERE rank <= 10
