-- uses: shop_funnel
-- Each funnel stage as a percentage of the first.
SELECT stage, events,
       CASE WHEN (SELECT events FROM shop_funnel WHERE stage = 1) = 0 THEN 0.0
            ELSE 100.0 * events / (SELECT events FROM shop_funnel WHERE stage = 1) END AS percent_of_first
FROM shop_funnel
