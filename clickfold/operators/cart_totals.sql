-- uses: cart_state
-- Lines, items and value of every open cart.
SELECT user_id, count(*) AS lines, CAST(sum(amount) AS BIGINT) AS items,
       CAST(coalesce(sum(unit_price * amount), 0) AS DECIMAL(22,2)) AS cart_value
FROM cart_state GROUP BY user_id
