-- uses: validate_segments
-- Accepted definitions with known members, form defaults applied and members sorted and distinct.
WITH ok AS (
    SELECT s.* FROM saved_segment s JOIN validate_segments v ON v.segment_id = s.segment_id AND v.accepted
    WHERE NOT EXISTS (SELECT 1 FROM (SELECT unnest(s.brand_ids) AS id) m WHERE m.id NOT IN (SELECT brand_id FROM brand))
      AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(s.category_ids) AS id) m WHERE m.id NOT IN (SELECT category_id FROM category))
)
SELECT segment_id, segment_name, coalesce(gender, 'Female') AS gender,
       CAST(coalesce(min_price, 0) AS DECIMAL(10,2)) AS min_price,
       CAST(coalesce(max_price, 1000) AS DECIMAL(10,2)) AS max_price,
       coalesce(min_date, DATE '2022-01-01') AS min_date,
       coalesce(list_sort(list_distinct(brand_ids)), []) AS brand_ids,
       coalesce(list_sort(list_distinct(category_ids)), []) AS category_ids
FROM ok
