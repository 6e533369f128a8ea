-- uses: product_fact, segment_rules, segment_brand_names, segment_category_names
-- Every fact row paired with each saved segment whose rule it satisfies.
SELECT r.segment_id, f.*
FROM product_fact f
JOIN segment_rules r ON f.gender = r.gender_key
WHERE f.price BETWEEN r.min_price AND r.max_price
  AND f.interaction_date > r.min_date
  AND (r.any_brand OR f.brand_name IN (SELECT b.name FROM segment_brand_names b WHERE b.segment_id = r.segment_id))
  AND (r.any_category OR f.category IN (SELECT c.name FROM segment_category_names c WHERE c.segment_id = r.segment_id))
