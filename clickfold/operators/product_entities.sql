-- Catalog documents flattened to the tracked product fields.
SELECT id AS product_id, name AS product_name, isInStock AS is_in_stock, gender, category,
       price.current.value AS price,
       CASE WHEN len(availableSizes) > 0 THEN availableSizes[1] END AS size,
       rating, totalReviewCount AS total_reviews, substr(productionDate, 1, 10) AS production_date,
       brandName AS brand_name
FROM product_doc
