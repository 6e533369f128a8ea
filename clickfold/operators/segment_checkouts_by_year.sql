-- uses: segment_match
-- Matched checkout rows per segment and year.
SELECT segment_id, CAST(year AS INTEGER) AS year, count(*) AS orders
FROM segment_match WHERE action = 'checkout' GROUP BY segment_id, year
