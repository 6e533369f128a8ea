-- uses: product_fact
-- Fact rows of the ad-hoc segment: female, three brands, two categories, 50 to 500, after 2022-06-30.
SELECT * FROM product_fact
WHERE gender = lower('Female')
  AND brand_name IN ('Norrvik', 'Caldera & Co', 'O''Malley Knit')
  AND category IN ('jeans', 'shoes')
  AND price BETWEEN 50 AND 500
  AND interaction_date > DATE '2022-06-30'
