-- uses: segment_match
-- Segment and fact-row pairs in reported form.
SELECT segment_id, root_id_event, user_id, action, price, interaction_date FROM segment_match
