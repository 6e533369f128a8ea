-- uses: list_segments
-- Six (field, value) rows per saved segment.
SELECT segment_id, 'Gender' AS field, gender AS value FROM list_segments
UNION ALL SELECT segment_id, 'Brands', array_to_string(brand_names, ', ') FROM list_segments
UNION ALL SELECT segment_id, 'Categories', array_to_string(category_names, ', ') FROM list_segments
UNION ALL SELECT segment_id, 'Min price', CAST(min_price AS VARCHAR) FROM list_segments
UNION ALL SELECT segment_id, 'Max price', CAST(max_price AS VARCHAR) FROM list_segments
UNION ALL SELECT segment_id, 'Interaction date since', strftime(min_date, '%Y-%m-%d') FROM list_segments
