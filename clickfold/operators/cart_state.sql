-- uses: basket_events
-- Open cart lines replayed from add, remove and checkout events.
WITH c AS (SELECT * FROM basket_events WHERE target = 'cart' AND action IN ('add', 'remove', 'checkout')),
r AS (
    SELECT user_id, product_id, root_tstamp AS rts, root_id AS rid
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY root_tstamp DESC, root_id DESC) AS n
          FROM c WHERE action IN ('remove', 'checkout')) x WHERE n = 1
),
a AS (
    SELECT c.* FROM c LEFT JOIN r ON r.user_id = c.user_id AND r.product_id = c.product_id
    WHERE c.action = 'add' AND (r.rts IS NULL OR c.root_tstamp > r.rts OR (c.root_tstamp = r.rts AND c.root_id > r.rid))
),
s AS (
    SELECT user_id, product_id, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS amount,
           arg_max_null(price, (root_tstamp, root_id)) AS unit_price
    FROM a GROUP BY user_id, product_id
)
SELECT s.user_id, s.product_id, s.amount, s.unit_price,
       timezone('UTC', (SELECT max(root_tstamp) FROM c WHERE c.user_id = s.user_id AND c.product_id = s.product_id)) AS last_tstamp
FROM s WHERE amount > 0
