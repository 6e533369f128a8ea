-- uses: normalize_requests
-- Brute force: every request against every product, sorted and paged ten at a time.
WITH prod AS (
    SELECT id AS product_id, price.current.value AS price, name, brandName AS brand, category, gender,
           productionDate, isInStock
    FROM product_doc
), pairs AS (
    SELECT r.request_id, r.page, r.sort_order, p.product_id, p.price
    FROM normalize_requests r JOIN prod p
      ON (r.brand = 'all' OR p.brand = r.brand)
     AND (r.category = 'all' OR p.category = r.category)
     AND (r.gender = 'all' OR p.gender = r.gender)
     AND (r.search = '' OR contains(lower(p.name), lower(r.search)) OR contains(lower(p.brand), lower(r.search))
          OR contains(lower(p.category), lower(r.search)))
     AND (NOT r.in_stock OR p.isInStock)
     AND (r.price = 'all' OR p.price <= r.max_price)
     AND (r.date = '' OR p.productionDate = r.date)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id
                                 ORDER BY CASE WHEN sort_order <> '' THEN price END ASC NULLS LAST, product_id) AS rk
    FROM pairs
), paged AS (
    SELECT * FROM ranked WHERE page >= 1 AND rk > (CAST(page AS BIGINT) - 1) * 10 AND rk <= CAST(page AS BIGINT) * 10
)
SELECT request_id,
       CAST(CASE WHEN sort_order NOT IN ('', 'asc', 'price low')
                 THEN row_number() OVER (PARTITION BY request_id ORDER BY price DESC NULLS LAST, product_id)
                 ELSE rk - (CAST(page AS BIGINT) - 1) * 10 END AS INTEGER) AS position,
       product_id, price
FROM paged
