-- uses: product_fact
-- Checkout hours in bins of 0.1 with densities.
WITH x AS (SELECT CAST(floor(CAST(hour_of_day AS DECIMAL(10,1)) * 10) / 10 AS DECIMAL(5,1)) AS bin_start
           FROM product_fact WHERE action = 'checkout' AND hour_of_day IS NOT NULL),
b AS (SELECT bin_start, count(*) AS n FROM x GROUP BY bin_start)
SELECT bin_start, n AS rows, n / ((SELECT count(*) FROM x) * 0.1) AS density FROM b
