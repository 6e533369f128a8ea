-- uses: product_fact
-- Fact rows per shifted hour and action.
SELECT hour_of_day, action, count(*) AS events FROM product_fact GROUP BY hour_of_day, action
