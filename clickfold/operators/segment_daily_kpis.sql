-- uses: segment_match
-- Per saved segment and interaction date: events, checkouts, revenue and conversion.
SELECT segment_id, interaction_date, count(*) AS events,
       count(*) FILTER (WHERE action = 'checkout') AS orders,
       CAST(coalesce(sum(price) FILTER (WHERE action = 'checkout'), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(count(*) FILTER (WHERE action = 'checkout') AS DOUBLE) / count(*) AS conversion_rate
FROM segment_match GROUP BY segment_id, interaction_date
