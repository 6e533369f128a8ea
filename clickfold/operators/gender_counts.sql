-- uses: product_fact
-- Fact rows per stored product gender.
SELECT gender, count(*) AS events FROM product_fact GROUP BY gender
