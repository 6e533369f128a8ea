-- uses: product_fact, search_fact
-- Rows of every table before and after user 100 is erased.
WITH events AS (
    SELECT DISTINCT root_id FROM user_entity WHERE user_id = '100'
), envelopes AS (
    SELECT DISTINCT event_id FROM (SELECT event_id, unnest(context).data AS data FROM tracker_payload)
    WHERE CASE WHEN json_valid(data) THEN json_extract_string(data, '$.user_id') END = '100'
), gone AS (
    SELECT 'product_event' AS table_name, root_id IN (FROM events) AS erased FROM product_event
    UNION ALL SELECT 'product_entity', root_id IN (FROM events) FROM product_entity
    UNION ALL SELECT 'user_entity', root_id IN (FROM events) FROM user_entity
    UNION ALL SELECT 'device_context', root_id IN (FROM events) FROM device_context
    UNION ALL SELECT 'geo_context', root_id IN (FROM events) FROM geo_context
    UNION ALL SELECT 'search_context', root_id IN (FROM events) FROM search_context
    UNION ALL SELECT 'product_fact', root_id_event IN (FROM events) FROM product_fact
    UNION ALL SELECT 'search_fact', root_id_search IN (FROM events) FROM search_fact
    UNION ALL SELECT 'tracker_payload', event_id IN (FROM envelopes) FROM tracker_payload
    UNION ALL SELECT 'payload_device', event_id IN (FROM envelopes) FROM payload_device
    UNION ALL SELECT 'shop_request', coalesce(user_id = '100', false) FROM shop_request
    UNION ALL SELECT 'shop_action', coalesce(user_id = '100', false) FROM shop_action
    UNION ALL SELECT 'user_doc', id = '100' FROM user_doc
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (erased) AS rows_removed, count(*) FILTER (NOT erased) AS rows_left
FROM gone GROUP BY table_name
