-- Distinct category names of the category ids listed by each saved segment.
SELECT DISTINCT m.segment_id, c.name AS name
FROM (SELECT segment_id, unnest(category_ids) AS member_id FROM saved_segment) m
JOIN category c ON c.category_id = m.member_id
