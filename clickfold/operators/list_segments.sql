-- uses: segment_brand_names, segment_category_names
-- Saved segments with sorted member names.
SELECT s.segment_id, s.segment_name, s.gender, s.min_price, s.max_price, s.min_date,
       coalesce((SELECT list_sort(list(b.name)) FROM segment_brand_names b WHERE b.segment_id = s.segment_id), []) AS brand_names,
       coalesce((SELECT list_sort(list(c.name)) FROM segment_category_names c WHERE c.segment_id = s.segment_id), []) AS category_names
FROM saved_segment s
