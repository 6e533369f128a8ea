-- The store after deleting segments '7', '12' and an absent id.
SELECT * FROM saved_segment WHERE segment_id NOT IN ('7', '12', 'no-such-segment')
