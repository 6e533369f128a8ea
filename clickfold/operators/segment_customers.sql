-- uses: segment_match
-- Distinct contact tuples per saved segment.
SELECT DISTINCT segment_id, user_full_name, email, phone, address FROM segment_match
