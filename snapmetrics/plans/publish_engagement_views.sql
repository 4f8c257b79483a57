WITH like_pairs AS (
    SELECT user_id, photo_id, min(created_at) AS created_at
    FROM likes
    WHERE user_id IS NOT NULL AND photo_id IS NOT NULL
    GROUP BY user_id, photo_id
),
periods AS (
    SELECT month(created_dat) AS period FROM photos
    UNION SELECT month(created_at) FROM like_pairs
    UNION SELECT month(created_at) FROM comments
)
SELECT 'user_activity_summary' AS view_name, (SELECT count(*) FROM users) AS row_count
UNION ALL
SELECT 'monthly_engagement', (SELECT count(*) FROM users) * (SELECT count(*) FROM periods)
UNION ALL
SELECT 'lifetime_engagement', CASE WHEN (SELECT count(*) FROM periods) > 0 THEN (SELECT count(*) FROM users) ELSE 0 END
