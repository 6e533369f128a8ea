-- uses: segment_match
-- Four funnel stages per saved segment.
WITH c AS (
    SELECT segment_id, count(*) AS s1,
           count(*) FILTER (WHERE action = 'view') AS s2,
           count(*) FILTER (WHERE action = 'add') AS s3,
           count(*) FILTER (WHERE action = 'checkout') AS s4
    FROM segment_match GROUP BY segment_id
), s AS (
    SELECT x.segment_id, coalesce(c.s1, 0) AS s1, coalesce(c.s2, 0) AS s2, coalesce(c.s3, 0) AS s3, coalesce(c.s4, 0) AS s4
    FROM saved_segment x LEFT JOIN c ON c.segment_id = x.segment_id
)
SELECT segment_id, 1 AS stage, CAST(s1 AS BIGINT) AS events FROM s
UNION ALL SELECT segment_id, 2, CAST(s2 AS BIGINT) FROM s
UNION ALL SELECT segment_id, 3, CAST(s3 AS BIGINT) FROM s
UNION ALL SELECT segment_id, 4, CAST(s4 AS BIGINT) FROM s
