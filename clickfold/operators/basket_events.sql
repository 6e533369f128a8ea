-- Product events with product and user, keeping event ids whose rows agree in all three tables.
WITH e AS (SELECT DISTINCT * FROM product_event),
p AS (SELECT DISTINCT * FROM product_entity),
u AS (SELECT DISTINCT * FROM user_entity),
ok AS (
    SELECT root_id FROM e GROUP BY root_id HAVING count(*) = 1
    INTERSECT SELECT root_id FROM p GROUP BY root_id HAVING count(*) = 1
    INTERSECT SELECT root_id FROM u GROUP BY root_id HAVING count(*) = 1
)
SELECT e.root_id, e.root_tstamp, e.action, e.target, p.product_id, p.quantity, p.price, u.user_id
FROM e JOIN p ON p.root_id = e.root_id JOIN u ON u.root_id = e.root_id
WHERE e.root_id IN (SELECT root_id FROM ok) AND u.user_id IS NOT NULL AND p.product_id IS NOT NULL
