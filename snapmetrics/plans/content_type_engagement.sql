WITH media AS (SELECT photo_id, min(lower(trim(media_type))) AS media_type FROM photo_media GROUP BY photo_id),
liked AS (SELECT photo_id, count(DISTINCT user_id) AS n FROM likes WHERE user_id IS NOT NULL GROUP BY photo_id),
commented AS (SELECT photo_id, count(*) AS n FROM comments GROUP BY photo_id),
posts AS (
    SELECT p.user_id, coalesce(m.media_type, 'unknown') AS media_type, coalesce(l.n, 0) AS likes, coalesce(c.n, 0) AS comments
    FROM photos p
    LEFT JOIN media m ON m.photo_id = p.id
    LEFT JOIN liked l ON l.photo_id = p.id
    LEFT JOIN commented c ON c.photo_id = p.id
    WHERE p.user_id IN (SELECT id FROM users)
),
levels AS (
    SELECT user_id, CASE WHEN count(*) >= 5 AND (sum(likes) >= 150 OR sum(comments) >= 140) THEN 'Highly Active User'
                         WHEN count(*) < 5 THEN 'Moderately Active User'
                         ELSE 'Inactive User' END AS level
    FROM posts GROUP BY user_id
),
totals AS (
    SELECT level, media_type, count(DISTINCT p.user_id) AS accounts, count(*) AS posts,
           sum(likes)::BIGINT AS likes, sum(comments)::BIGINT AS comments
    FROM posts p JOIN levels v ON v.user_id = p.user_id
    GROUP BY level, media_type
)
SELECT level AS user_activity_type, media_type, accounts, posts, likes AS total_likes, comments AS total_comments,
       ((200 * likes + posts) // (2 * posts)) / 100.0::DOUBLE AS avg_likes_per_post,
       ((200 * comments + posts) // (2 * posts)) / 100.0::DOUBLE AS avg_comments_per_post,
       ((20000 * posts + level_posts) // (2 * level_posts)) / 10000.0::DOUBLE AS post_share
FROM (SELECT *, (sum(posts) OVER (PARTITION BY level))::BIGINT AS level_posts FROM totals)
