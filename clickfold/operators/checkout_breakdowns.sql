-- uses: product_fact
-- The four checkout breakdowns as (dimension, value text, checkouts).
WITH c AS (SELECT * FROM product_fact WHERE action = 'checkout')
SELECT 'rating' AS dimension, CAST(rating AS VARCHAR) AS value, count(rating) AS checkouts FROM c GROUP BY rating
UNION ALL SELECT 'device_name', device_name, count(device_name) FROM c GROUP BY device_name
UNION ALL SELECT 'agent_name', agent_name, count(agent_name) FROM c GROUP BY agent_name
UNION ALL SELECT 'operating_system_name', operating_system_name, count(operating_system_name) FROM c GROUP BY operating_system_name
