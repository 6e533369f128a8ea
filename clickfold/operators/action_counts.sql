-- uses: product_fact
-- Fact rows per action.
SELECT action, count(*) AS events FROM product_fact GROUP BY action
