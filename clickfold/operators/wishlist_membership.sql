-- uses: basket_events
-- For each view, whether adds since the last removal before it leave the product on the wishlist.
WITH w AS (SELECT * FROM basket_events WHERE target = 'wishlist' AND action IN ('add', 'remove')),
v AS (SELECT * FROM basket_events WHERE action = 'view' AND target = 'none')
SELECT v.root_id, v.user_id, v.product_id,
       coalesce((
           SELECT count(*) FILTER (WHERE w.action = 'add' AND NOT EXISTS (
                      SELECT 1 FROM w w2 WHERE w2.user_id = v.user_id AND w2.product_id = v.product_id
                        AND w2.action = 'remove'
                        AND (w2.root_tstamp > w.root_tstamp OR (w2.root_tstamp = w.root_tstamp AND w2.root_id > w.root_id))
                        AND (w2.root_tstamp < v.root_tstamp OR (w2.root_tstamp = v.root_tstamp AND w2.root_id < v.root_id))))
           FROM w WHERE w.user_id = v.user_id AND w.product_id = v.product_id
             AND (w.root_tstamp < v.root_tstamp OR (w.root_tstamp = v.root_tstamp AND w.root_id < v.root_id))
       ), 0) > 0 AS in_wishlist
FROM v
