-- The stored dimensions after creating the store.
SELECT 'brand' AS dimension, brand_id AS id, brand_name AS name FROM brand
UNION ALL
SELECT 'category', category_id, name FROM category
