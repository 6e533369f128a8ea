-- uses: envelope_checks
-- One row per accepted event id: its earliest valid copy (ties by lower event data text).
WITH w AS (
    SELECT event_id, arg_min({'t': collector_tstamp, 'event': event, 'context': context}, (collector_tstamp, event.data)) AS c
    FROM envelope_checks WHERE reason IS NULL GROUP BY event_id
)
SELECT event_id AS root_id, timezone('UTC', c.t) AS root_tstamp,
       regexp_extract(c.event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) AS event_name,
       CASE WHEN regexp_extract(c.event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'product_event'
            THEN json_extract_string(c.event.data, '$.action') END AS action,
       CASE WHEN regexp_extract(c.event.schema, '^iglu:([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) = 'product_event'
            THEN json_extract_string(c.event.data, '$.target') END AS target,
       CAST(coalesce(len(c.context), 0) AS INTEGER) AS contexts
FROM w
