WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents
), worded AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words, min(doc_id) OVER (PARTITION BY text) AS first_id FROM texts
), masked AS (
    SELECT w.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
           (len(words) < 50)::INT + 2 * (100 * len(list_distinct(words)) < 65 * len(words))::INT
           + 4 * (100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text))::INT
           + 8 * regexp_matches(text, '[#$%&*|]')::INT + 16 * (w.doc_id > first_id)::INT AS mask
    FROM worded w LEFT JOIN labels l USING (doc_id)
), letters(letter, bit) AS (
    VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16)
), grown(filter_order, applied, steps) AS (
    SELECT '', 0, CAST([] AS STRUCT(step INT, bit INT, before INT)[])
    UNION ALL
    SELECT filter_order || letter, applied | bit,
           list_append(steps, {'step': length(filter_order)::INT + 1, 'bit': bit::INT, 'before': applied::INT})
    FROM grown, letters WHERE applied & bit = 0
), orders AS (
    SELECT filter_order, unnest(steps, recursive := true) FROM grown WHERE length(filter_order) = 5
), counted AS (
    SELECT part, filter_order, step, bit,
           count(*) FILTER (mask & (before | bit) = 0) AS kept,
           count(*) FILTER (mask & bit != 0 AND mask & before = 0) AS removed,
           count(*) FILTER (mask & bit != 0 AND mask & before != 0) AS redundant,
           count(*) FILTER (mask = bit) AS unique_fails,
           count(*) FILTER (mask & bit != 0 AND mask & before = 0 AND good) AS good_lost,
           count(*) FILTER (mask & bit != 0 AND mask & before = 0 AND toxic) AS toxic_lost
    FROM masked, orders GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, bit) AS BIGINT) AS shapley
FROM counted
