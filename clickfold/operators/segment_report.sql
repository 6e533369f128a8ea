-- uses: segment_kpis_rounded, segment_brand_names, segment_category_names
-- Readable definition and rounded figures of every saved segment.
SELECT s.segment_id, s.segment_name, s.gender, s.min_price, s.max_price, s.min_date,
       coalesce((SELECT string_agg(b.name, ', ' ORDER BY b.name COLLATE "C") FROM segment_brand_names b WHERE b.segment_id = s.segment_id), '') AS brands,
       coalesce((SELECT string_agg(c.name, ', ' ORDER BY c.name COLLATE "C") FROM segment_category_names c WHERE c.segment_id = s.segment_id), '') AS categories,
       k.customers, k.revenue, k.lifetime_value, k.avg_order_value, k.conversion_percent
FROM saved_segment s JOIN segment_kpis_rounded k ON k.segment_id = s.segment_id
