-- Integrity violations of the saved segments.
WITH b AS (SELECT segment_id, unnest(brand_ids) AS member_id FROM saved_segment),
c AS (SELECT segment_id, unnest(category_ids) AS member_id FROM saved_segment)
SELECT DISTINCT * FROM (
    SELECT segment_id, 'duplicate_id' AS kind, CAST(NULL AS BIGINT) AS member_id FROM saved_segment GROUP BY segment_id HAVING count(*) > 1
    UNION ALL SELECT segment_id, 'null_name', NULL FROM saved_segment WHERE segment_name IS NULL
    UNION ALL SELECT segment_id, 'unknown_brand', member_id FROM b WHERE member_id NOT IN (SELECT brand_id FROM brand)
    UNION ALL SELECT segment_id, 'repeated_brand', member_id FROM b GROUP BY segment_id, member_id HAVING count(*) > 1
    UNION ALL SELECT segment_id, 'unknown_category', member_id FROM c WHERE member_id NOT IN (SELECT category_id FROM category)
    UNION ALL SELECT segment_id, 'repeated_category', member_id FROM c GROUP BY segment_id, member_id HAVING count(*) > 1
) v
