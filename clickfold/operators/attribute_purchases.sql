-- uses: product_fact, search_fact
-- Every purchase with its buyer's latest fitting search of the seven days before it.
WITH purchases AS (
    SELECT DISTINCT root_id_event, user_id, product_id, brand_name, category, gender, price, root_tstamp
    FROM product_fact WHERE action = 'checkout'
), fitting AS (
    SELECT p.root_id_event, p.user_id, p.product_id, p.price, p.root_tstamp AS purchase_tstamp, s.root_id_search, s.root_tstamp AS search_tstamp,
           row_number() OVER (PARTITION BY p.root_id_event, p.user_id, p.product_id, p.brand_name, p.category, p.gender, p.price, p.root_tstamp
                              ORDER BY s.root_tstamp DESC NULLS LAST, encode(s.root_id_search) DESC) AS place
    FROM purchases p LEFT JOIN search_fact s
      ON s.user_id = p.user_id AND s.root_tstamp < p.root_tstamp AND s.root_tstamp >= p.root_tstamp - INTERVAL 168 HOUR
     AND (s.brand IS NULL OR s.brand IN ('all', p.brand_name)) AND (s.category IS NULL OR s.category IN ('all', p.category))
     AND (s.gender IS NULL OR s.gender IN ('all', p.gender)) AND (s.max_price IS NULL OR s.max_price >= p.price)
)
SELECT root_id_event, user_id, product_id, price, purchase_tstamp, root_id_search, search_tstamp FROM fitting WHERE place = 1
