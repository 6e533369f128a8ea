-- Searched brand and category names resolved to dimension ids.
WITH n AS (
    SELECT DISTINCT 'brand' AS dimension, brand AS name FROM search_context WHERE brand IS NOT NULL AND brand <> 'all'
    UNION
    SELECT DISTINCT 'category', category FROM search_context WHERE category IS NOT NULL AND category <> 'all'
), d AS (
    SELECT 'brand' AS dimension, brand_name AS name, min(brand_id) AS id FROM brand GROUP BY brand_name
    UNION ALL
    SELECT 'category', name, min(category_id) FROM category GROUP BY name
)
SELECT n.dimension, n.name, d.id, d.id IS NOT NULL AS known
FROM n LEFT JOIN d ON d.dimension = n.dimension AND d.name = n.name
