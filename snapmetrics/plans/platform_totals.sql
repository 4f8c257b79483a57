WITH like_pairs AS (
    SELECT user_id, photo_id, min(created_at) AS created_at
    FROM likes
    WHERE user_id IS NOT NULL AND photo_id IS NOT NULL
    GROUP BY user_id, photo_id
)
SELECT (SELECT count(*) FROM users) AS total_users,
       (SELECT count(*) FROM photos) AS total_posts,
       (SELECT count(*) FROM like_pairs) AS total_likes,
       (SELECT count(*) FROM comments) AS total_comments
