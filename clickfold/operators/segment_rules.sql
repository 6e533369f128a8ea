-- One rule per saved segment: lower-cased gender key, bounds, and whether each member list restricts.
SELECT s.segment_id, lower(s.gender) AS gender_key, s.min_price, s.max_price, s.min_date,
       (s.brand_ids IS NULL OR len(s.brand_ids) = 0) AS any_brand,
       (s.category_ids IS NULL OR len(s.category_ids) = 0) AS any_category
FROM saved_segment s
