-- Every user's wishlist after all logged additions and removals.
WITH changes AS (
    SELECT * FROM shop_action WHERE target = 'wishlist' AND user_id IS NOT NULL AND product_id IS NOT NULL
), entries AS (
    SELECT id AS user_id, unnest(userWishlist) AS entry, 0 AS logged, NULL::TIMESTAMPTZ AS moment,
           generate_subscripts(userWishlist, 1) AS place
    FROM user_doc
    UNION ALL
    SELECT c.user_id, {'id': p.id, 'title': p.name, 'price': p.price.current.value,
                       'selectedSize': coalesce(nullif(c.selected_size, ''), p.availableSizes[1])}, 1, c.action_tstamp, c.action_id
    FROM changes c JOIN product_doc p ON p.id = c.product_id WHERE c.action = 'add'
), standing AS (
    SELECT * FROM entries e WHERE NOT EXISTS (
        SELECT 1 FROM changes r WHERE r.action = 'remove' AND r.user_id = e.user_id AND r.product_id = e.entry.id
          AND (e.logged = 0 OR (r.action_tstamp, r.action_id) > (e.moment, e.place)))
), folded AS (
    SELECT user_id, list(entry ORDER BY logged, moment, place) AS wishlist FROM standing GROUP BY user_id
)
SELECT u.id AS user_id, coalesce(wishlist, []) AS wishlist, CAST(coalesce(len(wishlist), 0) AS INTEGER) AS entries
FROM user_doc u LEFT JOIN folded f ON f.user_id = u.id
