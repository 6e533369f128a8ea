-- uses: segment_match
-- Customers, buyers, orders, revenue and value ratios per saved segment; zero rows for empty segments.
WITH base AS (
    SELECT segment_id, count(*) AS events,
           count(*) FILTER (WHERE action = 'checkout') AS orders,
           sum(price) FILTER (WHERE action = 'checkout') AS revenue,
           count(DISTINCT user_id) FILTER (WHERE action = 'checkout') AS buyers
    FROM segment_match GROUP BY segment_id
), cust AS (
    SELECT segment_id, count(*) AS customers
    FROM (SELECT DISTINCT segment_id, user_full_name, email, phone, address FROM segment_match) d
    GROUP BY segment_id
), yr AS (
    SELECT segment_id, year, count(*) AS n FROM segment_match WHERE action = 'checkout' GROUP BY segment_id, year
), first_year AS (
    SELECT segment_id, arg_min(n, year) AS earliest_year_orders FROM yr GROUP BY segment_id
), k AS (
    SELECT s.segment_id, s.segment_name,
           CAST(coalesce(b.events, 0) AS BIGINT) AS events,
           CAST(coalesce(c.customers, 0) AS BIGINT) AS customers,
           CAST(coalesce(b.buyers, 0) AS BIGINT) AS buyers,
           CAST(coalesce(b.orders, 0) AS BIGINT) AS orders,
           CAST(coalesce(b.revenue, 0) AS DECIMAL(20,2)) AS revenue,
           CAST(coalesce(f.earliest_year_orders, 0) AS BIGINT) AS earliest_year_orders
    FROM saved_segment s
    LEFT JOIN base b ON b.segment_id = s.segment_id
    LEFT JOIN cust c ON c.segment_id = s.segment_id
    LEFT JOIN first_year f ON f.segment_id = s.segment_id
), r AS (
    SELECT *,
           CASE WHEN orders = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / CAST(orders AS DOUBLE) END AS avg_order_value,
           CASE WHEN customers = 0 THEN 0.0 ELSE CAST(orders AS DOUBLE) / CAST(customers AS DOUBLE) END AS purchase_frequency,
           CASE WHEN customers = 0 THEN 0.0 ELSE CAST(earliest_year_orders * 20 AS DOUBLE) / CAST(customers AS DOUBLE) END AS customer_lifespan,
           CASE WHEN events = 0 THEN 0.0 ELSE CAST(orders AS DOUBLE) / CAST(events AS DOUBLE) END AS conversion_rate
    FROM k
)
SELECT segment_id, segment_name, events, customers, buyers, orders, revenue, earliest_year_orders,
       avg_order_value, purchase_frequency, customer_lifespan,
       avg_order_value * purchase_frequency * customer_lifespan AS lifetime_value, conversion_rate
FROM r
