-- uses: segment_match
-- Matched rows per segment, shifted hour and action.
SELECT segment_id, hour_of_day, action, count(*) AS events
FROM segment_match GROUP BY segment_id, hour_of_day, action
