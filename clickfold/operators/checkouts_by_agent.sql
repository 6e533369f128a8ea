-- uses: product_fact
-- Checkout rows per agent_name; the NULL group counts 0.
SELECT agent_name, count(agent_name) AS checkouts FROM product_fact WHERE action = 'checkout' GROUP BY agent_name
