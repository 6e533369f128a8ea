-- uses: product_fact
-- One row per hour present, one count column per action.
SELECT hour_of_day,
       count(*) FILTER (WHERE action = 'view') AS "view", count(*) FILTER (WHERE action = 'add') AS "add",
       count(*) FILTER (WHERE action = 'remove') AS "remove", count(*) FILTER (WHERE action = 'checkout') AS "checkout"
FROM product_fact GROUP BY hour_of_day
