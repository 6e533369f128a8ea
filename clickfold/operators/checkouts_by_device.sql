-- uses: product_fact
-- Checkout rows per device_name; the NULL group counts 0.
SELECT device_name, count(device_name) AS checkouts FROM product_fact WHERE action = 'checkout' GROUP BY device_name
