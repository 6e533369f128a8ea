-- uses: segment_kpis
-- Dashboard form of the segment figures: cents with halves to even, conversion as a whole percent.
SELECT segment_id, segment_name, customers, revenue,
       CAST(round_even(CAST(lifetime_value AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) AS lifetime_value,
       CAST(round_even(CAST(avg_order_value AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) AS avg_order_value,
       CAST(round(round_even(CAST(conversion_rate AS DECIMAL(38,10)), 2) * 100) AS INTEGER) AS conversion_percent
FROM segment_kpis
