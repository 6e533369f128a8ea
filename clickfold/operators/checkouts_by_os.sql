-- uses: product_fact
-- Checkout rows per operating_system_name; the NULL group counts 0.
SELECT operating_system_name, count(operating_system_name) AS checkouts FROM product_fact WHERE action = 'checkout' GROUP BY operating_system_name
