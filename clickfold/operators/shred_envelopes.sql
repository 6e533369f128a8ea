-- uses: envelope_checks
-- Product entity rows of valid envelopes, typed and snake-cased.
WITH c AS (
    SELECT event_id, collector_tstamp, unnest(context) AS part FROM envelope_checks WHERE reason IS NULL
), p AS (
    SELECT event_id AS root_id, collector_tstamp AS root_tstamp,
           regexp_extract(part.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) AS schema_vendor,
           regexp_extract(part.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) AS schema_name,
           regexp_extract(part.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 3) AS schema_format,
           regexp_extract(part.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 4) AS schema_version,
           part.data AS d
    FROM c
)
SELECT root_id, timezone('UTC', root_tstamp) AS root_tstamp, schema_vendor, schema_name, schema_format, schema_version,
       CAST(json_extract(d, '$.product_id') AS BIGINT) AS product_id,
       json_extract_string(d, '$.product_name') AS product_name,
       CAST(json_extract(d, '$.isInStock') AS BOOLEAN) AS is_in_stock,
       json_extract_string(d, '$.gender') AS gender,
       json_extract_string(d, '$.category') AS category,
       CAST(json_extract(d, '$.quantity') AS INTEGER) AS quantity,
       CAST(json_extract(d, '$.price') AS DECIMAL(10,2)) AS price,
       json_extract_string(d, '$.size') AS size,
       CAST(json_extract(d, '$.rating') AS DOUBLE) AS rating,
       CAST(json_extract(d, '$.totalReviews') AS INTEGER) AS total_reviews,
       json_extract_string(d, '$.productionDate') AS production_date,
       json_extract_string(d, '$.brandName') AS brand_name
FROM p WHERE schema_vendor = 'com.threadline' AND schema_name = 'product_entity'
