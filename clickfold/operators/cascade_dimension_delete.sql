-- Saved segments after deleting brands 1 and 5 and category 4000.
WITH k AS (
    SELECT segment_id, brand_ids AS b0, category_ids AS c0,
           list_filter(brand_ids, lambda x: x NOT IN (1, 5)) AS brand_ids,
           list_filter(category_ids, lambda x: x NOT IN (4000)) AS category_ids
    FROM saved_segment
)
SELECT segment_id, brand_ids, category_ids,
       coalesce(len(b0) > 0 AND len(brand_ids) = 0, false) OR coalesce(len(c0) > 0 AND len(category_ids) = 0, false) AS emptied
FROM k
