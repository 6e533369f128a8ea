-- uses: product_fact
-- Located events per 200 m hexagon around 21.02 N, 105.78 E.
WITH p AS (
    SELECT 6371008.8 * radians(longitude - 105.78) * cos(radians(21.02)) AS x,
           6371008.8 * radians(latitude - 21.02) AS y
    FROM product_fact
    WHERE action IN ('view', 'add', 'remove', 'checkout') AND latitude IS NOT NULL AND longitude IS NOT NULL
), a AS (
    SELECT (sqrt(3) / 3 * x - y / 3) / 200.0 AS q, (2 * y / 3) / 200.0 AS r FROM p
), b AS (
    SELECT q, r, -q - r AS s, floor(q + 0.5) AS rq, floor(r + 0.5) AS rr, floor(-q - r + 0.5) AS rs FROM a
), c AS (
    SELECT *, abs(rq - q) AS dq, abs(rr - r) AS dr, abs(rs - s) AS ds FROM b
)
SELECT CAST(CASE WHEN dq > dr AND dq > ds THEN -rr - rs ELSE rq END AS BIGINT) AS hex_q,
       CAST(CASE WHEN dq > dr AND dq > ds THEN rr WHEN dr > ds THEN -rq - rs ELSE rr END AS BIGINT) AS hex_r,
       count(*) AS points
FROM c GROUP BY 1, 2
