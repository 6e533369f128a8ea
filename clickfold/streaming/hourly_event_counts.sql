-- Product events per UTC clock hour and action.
SELECT date_trunc('hour', timezone('UTC', root_tstamp)) AS window_start, action, count(*) AS events
FROM product_event GROUP BY 1, 2
