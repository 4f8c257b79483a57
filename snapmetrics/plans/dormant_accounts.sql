WITH events AS (
    SELECT user_id, created_dat AS created_at FROM photos WHERE created_dat IS NOT NULL
    UNION ALL
    SELECT user_id, min(created_at) AS created_at
    FROM likes
    WHERE created_at IS NOT NULL AND photo_id IS NOT NULL
    GROUP BY user_id, photo_id
    UNION ALL
    SELECT user_id, created_at FROM comments WHERE created_at IS NOT NULL
),
last_seen AS (
    SELECT user_id, max(created_at) AS last_activity_at
    FROM events
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
accounts AS (
    SELECT id AS user_id, min(username) AS username
    FROM users
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT a.user_id, a.username, l.last_activity_at
FROM accounts a
LEFT JOIN last_seen l ON a.user_id = l.user_id
WHERE l.last_activity_at IS NULL
   OR l.last_activity_at < (SELECT max(created_at) - INTERVAL 6 MONTH FROM events)
