-- Visits of every user, parted by pauses of more than 30 minutes.
WITH tracked AS (
    SELECT root_id, root_tstamp, action FROM product_event
    UNION ALL SELECT root_id, root_tstamp, 'search' FROM search_context
), named AS (
    SELECT DISTINCT u.user_id, t.root_id, timezone('UTC', t.root_tstamp) AS moment, t.action
    FROM user_entity u JOIN tracked t USING (root_id) WHERE u.user_id IS NOT NULL
), paused AS (
    SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) > INTERVAL 30 MINUTE, false) AS fresh FROM named
), numbered AS (
    SELECT *, sum(fresh::INT) OVER (PARTITION BY user_id ORDER BY moment) AS visit FROM paused
), reached AS (
    SELECT *, min(moment) FILTER (action = 'view') OVER w AS first_view, max(moment) FILTER (action = 'checkout') OVER w AS last_checkout
    FROM numbered WINDOW w AS (PARTITION BY user_id, visit)
)
SELECT user_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS events,
       count(*) FILTER (action = 'search') AS searches,
       CASE WHEN bool_or(action = 'add' AND moment BETWEEN first_view AND last_checkout) THEN 4
            WHEN bool_or(action = 'add' AND moment >= first_view) THEN 3
            WHEN min(first_view) IS NOT NULL THEN 2 ELSE 1 END AS stage
FROM reached GROUP BY user_id, visit
