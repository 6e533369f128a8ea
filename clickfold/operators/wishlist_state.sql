-- uses: basket_events
-- Wishlist entries left per user and product.
WITH w AS (SELECT * FROM basket_events WHERE target = 'wishlist' AND action IN ('add', 'remove')),
r AS (
    SELECT user_id, product_id, root_tstamp AS rts, root_id AS rid
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY root_tstamp DESC, root_id DESC) AS n
          FROM w WHERE action = 'remove') x WHERE n = 1
)
SELECT w.user_id, w.product_id, count(*) AS entries
FROM w LEFT JOIN r ON r.user_id = w.user_id AND r.product_id = w.product_id
WHERE w.action = 'add' AND (r.rts IS NULL OR w.root_tstamp > r.rts OR (w.root_tstamp = r.rts AND w.root_id > r.rid))
GROUP BY w.user_id, w.product_id
