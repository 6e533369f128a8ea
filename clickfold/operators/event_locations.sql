-- uses: product_fact
-- Coordinates of events with the four map actions.
SELECT latitude, longitude FROM product_fact WHERE action IN ('view', 'add', 'remove', 'checkout')
