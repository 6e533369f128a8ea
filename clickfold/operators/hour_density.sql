-- uses: product_fact
-- Gaussian kernel density of checkout hours on the grid 7.0 .. 30.0, bandwidth s * n^(-1/5).
WITH x AS (SELECT CAST(hour_of_day AS DOUBLE) AS v FROM product_fact WHERE action = 'checkout' AND hour_of_day IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd FROM x),
p AS (SELECT n, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(t AS DOUBLE) / 10 AS gx, CAST(CAST(t AS DECIMAL(5,1)) / 10 AS DECIMAL(5,1)) AS x FROM range(70, 301) r(t))
SELECT g.x, sum(exp(-pow((g.gx - x.v) / p.h, 2) / 2) / sqrt(2 * pi())) / (p.n * p.h) AS density
FROM g CROSS JOIN p CROSS JOIN x
GROUP BY g.x, p.n, p.h
