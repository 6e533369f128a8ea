-- uses: product_fact
-- Male and female counts and shares of their sum, one decimal place.
WITH c AS (SELECT count(*) FILTER (WHERE gender = 'male') AS m, count(*) FILTER (WHERE gender = 'female') AS f FROM product_fact)
SELECT 'male' AS gender, m AS events, CASE WHEN m + f = 0 THEN 0.0 ELSE round(100.0 * m / (m + f), 1) END AS share_percent FROM c
UNION ALL
SELECT 'female', f, CASE WHEN m + f = 0 THEN 0.0 ELSE round(100.0 * f / (m + f), 1) END FROM c
