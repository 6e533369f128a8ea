-- Stars, stock label, default size and size count of each product page.
SELECT id AS product_id,
       CAST(CASE WHEN rating IS NULL OR isnan(rating) THEN 0 ELSE least(greatest(ceil(rating), 0), 5) END AS INTEGER) AS full_stars,
       CASE WHEN isInStock THEN 'Yes' ELSE 'No' END AS stock_label,
       CASE WHEN len(availableSizes) > 0 THEN availableSizes[1] END AS default_size,
       CAST(coalesce(len(availableSizes), 0) AS INTEGER) AS size_count
FROM product_doc
