-- Per event id of product_event or product_entity: which inputs hold it, and its fact row count.
WITH ids AS (
    SELECT root_id, 'e' AS src FROM product_event UNION ALL
    SELECT root_id, 'p' FROM product_entity UNION ALL
    SELECT root_id, 'u' FROM user_entity UNION ALL
    SELECT root_id, 'd' FROM device_context UNION ALL
    SELECT root_id, 'g' FROM geo_context
), c AS (
    SELECT root_id,
           count(*) FILTER (WHERE src = 'e') AS ne, count(*) FILTER (WHERE src = 'p') AS np,
           count(*) FILTER (WHERE src = 'u') AS nu, count(*) FILTER (WHERE src = 'd') AS nd,
           count(*) FILTER (WHERE src = 'g') AS ng
    FROM ids GROUP BY root_id
)
SELECT root_id, ne > 0 AS has_event, np > 0 AS has_product, nu > 0 AS has_user, nd > 0 AS has_device,
       ng > 0 AS has_geo, CAST(ne * np * nu * nd * ng AS BIGINT) AS fact_rows
FROM c WHERE ne > 0 OR np > 0
