-- uses: segment_match
-- Matched rows per segment and action.
SELECT segment_id, action, count(*) AS events FROM segment_match GROUP BY segment_id, action
