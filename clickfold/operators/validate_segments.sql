-- Saved segments checked as new definitions in segment_id order.
WITH r AS (
    SELECT segment_id,
           CASE WHEN length(segment_name) = 0 THEN 'empty_name'
                WHEN EXISTS (SELECT 1 FROM saved_segment e WHERE e.segment_name = s.segment_name
                             AND e.segment_id < s.segment_id) THEN 'duplicate_name' END AS reason
    FROM saved_segment s
)
SELECT segment_id, reason IS NULL AS accepted, reason FROM r
