-- uses: product_fact
-- Checkout rows per rating; the NULL group counts 0.
SELECT rating, count(rating) AS checkouts FROM product_fact WHERE action = 'checkout' GROUP BY rating
