-- Shop URLs parsed into normalized search filters; the last repeated key wins.
WITH q AS (
    SELECT request_id, list_filter(string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&'), lambda p: p <> '') AS parts
    FROM shop_request
), p AS (
    SELECT request_id, unnest(generate_series(1, len(parts))) AS pos, unnest(parts) AS piece FROM q
), kv AS (
    SELECT request_id, pos,
           url_decode(replace(regexp_extract(piece, '^([^=]*)', 1), '+', ' ')) AS k,
           CASE WHEN strpos(piece, '=') > 0 THEN url_decode(replace(regexp_extract(piece, '^[^=]*=(.*)$', 1), '+', ' ')) ELSE '' END AS v
    FROM p
), last AS (
    SELECT request_id, k, arg_max(v, pos) AS v FROM kv GROUP BY request_id, k
), w AS (
    SELECT r.request_id,
           max(CASE WHEN k = 'brand' THEN v END) AS brand, max(CASE WHEN k = 'category' THEN v END) AS category,
           max(CASE WHEN k = 'gender' THEN v END) AS gender, max(CASE WHEN k = 'order' THEN v END) AS sort_order,
           max(CASE WHEN k = 'price' THEN v END) AS price, max(CASE WHEN k = 'search' THEN v END) AS search,
           coalesce(bool_or(k = 'stock'), false) AS in_stock, max(CASE WHEN k = 'page' THEN v END) AS page,
           max(CASE WHEN k = 'date' THEN v END) AS date
    FROM shop_request r LEFT JOIN last l ON l.request_id = r.request_id
    GROUP BY r.request_id
)
SELECT request_id, coalesce(brand, 'all') AS brand, coalesce(category, 'all') AS category,
       coalesce(gender, 'all') AS gender, coalesce(sort_order, '') AS sort_order,
       coalesce(price, 'all') AS price,
       TRY_CAST(regexp_extract(coalesce(price, 'all'), '^([0-9]+)', 1) AS INTEGER) AS max_price,
       coalesce(search, '') AS search, in_stock,
       CAST(CASE WHEN regexp_full_match(page, '-?[0-9]+') AND TRY_CAST(page AS INTEGER) <> 0 THEN TRY_CAST(page AS INTEGER) ELSE 1 END AS INTEGER) AS page,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
            THEN strftime(TRY_CAST(date AS DATE), '%Y-%m-%d') || 'T00:00:00.000Z' ELSE '' END AS date
FROM w
