-- Number of saved segments and the highest all-digit id.
SELECT count(*) AS segments,
       coalesce(max(CASE WHEN regexp_full_match(segment_id, '[0-9]+') THEN TRY_CAST(segment_id AS BIGINT) END), 0) AS max_numeric_id
FROM saved_segment
