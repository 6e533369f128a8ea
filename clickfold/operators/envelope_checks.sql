-- Each tracker envelope row with the first reason it is rejected (NULL when valid).
SELECT event_id, collector_tstamp, event, context,
       CASE WHEN event IS NULL OR event.schema IS NULL OR event.data IS NULL THEN 'no_event'
            WHEN NOT coalesce(json_valid(event.data) AND json_type(CASE WHEN json_valid(event.data) THEN event.data END) = 'OBJECT', false)
              OR list_bool_or(list_transform(coalesce(context, []), lambda c: NOT coalesce(json_valid(c.data) AND json_type(CASE WHEN json_valid(c.data) THEN c.data END) = 'OBJECT', false))) THEN 'bad_json'
            WHEN NOT (coalesce(regexp_matches(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$'), false) AND ((regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'com.threadline' AND regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'product_event') OR (regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'com.threadline' AND regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'search_context') OR (regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'com.threadline' AND regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'product_entity') OR (regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'com.threadline' AND regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'user_entity') OR (regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'org.geotrack' AND regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'geolocation_context')) AND regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 3) = 'jsonschema' AND regexp_matches(regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 4), '^1-[0-9]+-[0-9]+$'))
              OR list_bool_or(list_transform(coalesce(context, []), lambda c: NOT coalesce((coalesce(regexp_matches(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$'), false) AND ((regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'com.threadline' AND regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'product_event') OR (regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'com.threadline' AND regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'search_context') OR (regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'com.threadline' AND regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'product_entity') OR (regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'com.threadline' AND regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'user_entity') OR (regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'org.geotrack' AND regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'geolocation_context')) AND regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 3) = 'jsonschema' AND regexp_matches(regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 4), '^1-[0-9]+-[0-9]+$')), false))) THEN 'unknown_schema'
            WHEN NOT (CASE WHEN regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'com.threadline' AND regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'product_event' THEN coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.action') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.target') IN ('VARCHAR', 'NULL'), true)
                 WHEN regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'com.threadline' AND regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'search_context' THEN coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.brand') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.category') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.gender') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.max_price') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.min_production_date') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.search_text') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.match_product') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                 WHEN regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'com.threadline' AND regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'product_entity' THEN coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.product_id') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.product_name') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.isInStock') IN ('BOOLEAN', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.gender') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.category') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.quantity') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.size') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.totalReviews') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.productionDate') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.brandName') IN ('VARCHAR', 'NULL'), true)
                 WHEN regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'com.threadline' AND regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'user_entity' THEN coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.user_id') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.user_name') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.user_lastName') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.email') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.address') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.phone') IN ('VARCHAR', 'NULL'), true)
                 WHEN regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'org.geotrack' AND regexp_extract(event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'geolocation_context' THEN coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(event.data) THEN event.data END, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) ELSE true END)
              OR list_bool_or(list_transform(coalesce(context, []), lambda c: NOT (CASE WHEN regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'com.threadline' AND regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'product_event' THEN coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.action') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.target') IN ('VARCHAR', 'NULL'), true)
                 WHEN regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'com.threadline' AND regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'search_context' THEN coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.brand') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.category') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.gender') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.max_price') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.min_production_date') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.search_text') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.match_product') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                 WHEN regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'com.threadline' AND regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'product_entity' THEN coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.product_id') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.product_name') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.isInStock') IN ('BOOLEAN', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.gender') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.category') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.quantity') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.size') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.totalReviews') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.productionDate') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.brandName') IN ('VARCHAR', 'NULL'), true)
                 WHEN regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'com.threadline' AND regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'user_entity' THEN coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.user_id') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.user_name') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.user_lastName') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.email') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.address') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.phone') IN ('VARCHAR', 'NULL'), true)
                 WHEN regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) = 'org.geotrack' AND regexp_extract(c.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'geolocation_context' THEN coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(CASE WHEN json_valid(c.data) THEN c.data END, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) ELSE true END))) THEN 'wrong_type'
       END AS reason
FROM tracker_payload
