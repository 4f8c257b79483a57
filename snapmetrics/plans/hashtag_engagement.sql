WITH like_pairs AS (
    SELECT user_id, photo_id, min(created_at) AS created_at
    FROM likes
    WHERE user_id IS NOT NULL AND photo_id IS NOT NULL
    GROUP BY user_id, photo_id
),
likes_per_post AS (SELECT photo_id, count(*) AS n FROM like_pairs GROUP BY photo_id),
comments_per_post AS (SELECT photo_id, count(*) AS n FROM comments WHERE photo_id IS NOT NULL GROUP BY photo_id),
tag_uses AS (
    SELECT DISTINCT pt.photo_id, t.tag_name
    FROM photo_tags pt
    JOIN tags t ON t.id = pt.tag_id
    WHERE pt.photo_id IS NOT NULL
),
eligible AS (
    SELECT l.photo_id, l.n AS likes, c.n AS comments
    FROM likes_per_post l JOIN comments_per_post c ON c.photo_id = l.photo_id
),
per_tag AS (
    SELECT u.tag_name,
           CAST(sum(e.likes) AS BIGINT) AS count_likes,
           CAST(sum(e.comments) AS BIGINT) AS count_comments,
           count(DISTINCT e.photo_id) AS count_post
    FROM tag_uses u JOIN eligible e ON e.photo_id = u.photo_id
    GROUP BY u.tag_name
)
SELECT tag_name, count_likes, count_comments, count_post,
       count_likes + count_comments AS total_engagement,
       (CAST((200 * (count_likes + count_comments) + nullif(count_post, 0)) // (2 * nullif(count_post, 0)) AS DOUBLE) / 100) AS avg_engagement_per_post
FROM per_tag
ORDER BY avg_engagement_per_post DESC
