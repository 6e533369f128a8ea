-- uses: normalize_requests, search_catalog
-- The search record of each request with the number of products its page showed.
SELECT r.request_id, r.brand, r.category, r.gender, r.max_price, r.date AS min_production_date,
       r.search AS search_text,
       CAST((SELECT count(*) FROM search_catalog s WHERE s.request_id = r.request_id) AS INTEGER) AS match_product
FROM normalize_requests r
