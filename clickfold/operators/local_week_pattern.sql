-- uses: product_fact
-- Activity per local weekday and clock hour in Ho Chi Minh City.
WITH moved AS (
    SELECT *, timezone('Asia/Ho_Chi_Minh', timezone('UTC', root_tstamp)) AS moment FROM product_fact
)
SELECT CAST(dayofweek(moment) + 1 AS INTEGER) AS day_of_week, CAST(hour(moment) AS INTEGER) AS hour, count(*) AS events,
       count(*) FILTER (action = 'checkout') AS checkouts, count(DISTINCT user_id) AS users, count(DISTINCT CAST(moment AS DATE)) AS days
FROM moved GROUP BY 1, 2
