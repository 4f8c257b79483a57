WITH like_pairs AS (
    SELECT user_id, photo_id, min(created_at) AS created_at
    FROM likes
    WHERE user_id IS NOT NULL AND photo_id IS NOT NULL
    GROUP BY user_id, photo_id
),
events AS (
    SELECT created_at, 1 AS is_like, 0 AS is_comment, 0 AS is_post FROM like_pairs WHERE created_at IS NOT NULL
    UNION ALL
    SELECT created_at, 0, 1, 0 FROM comments WHERE created_at IS NOT NULL
    UNION ALL
    SELECT created_dat, 0, 0, 1 FROM photos WHERE created_dat IS NOT NULL
)
SELECT CAST(isodow(created_at) AS BIGINT) AS day_of_week,
       dayname(created_at) AS day_name,
       CAST(sum(is_like) AS BIGINT) AS total_likes,
       CAST(sum(is_comment) AS BIGINT) AS total_comments,
       CAST(sum(is_post) AS BIGINT) AS total_posts
FROM events
GROUP BY 1, 2
ORDER BY day_of_week
