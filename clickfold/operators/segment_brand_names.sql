-- Distinct brand names of the brand ids listed by each saved segment.
SELECT DISTINCT m.segment_id, b.brand_name AS name
FROM (SELECT segment_id, unnest(brand_ids) AS member_id FROM saved_segment) m
JOIN brand b ON b.brand_id = m.member_id
