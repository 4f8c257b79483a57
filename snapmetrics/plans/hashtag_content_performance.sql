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
per_tag AS (
    SELECT u.tag_name,
           count(DISTINCT p.id) AS no_of_posts,
           CAST(sum(coalesce(l.n, 0)) AS BIGINT) AS total_likes,
           CAST(sum(coalesce(c.n, 0)) AS BIGINT) AS total_comments
    FROM tag_uses u
    JOIN photos p ON p.id = u.photo_id
    LEFT JOIN likes_per_post l ON l.photo_id = u.photo_id
    LEFT JOIN comments_per_post c ON c.photo_id = u.photo_id
    GROUP BY u.tag_name
)
SELECT tag_name, no_of_posts, total_likes, total_comments,
       (CAST((200 * (total_likes) + nullif(no_of_posts, 0)) // (2 * nullif(no_of_posts, 0)) AS DOUBLE) / 100) AS avg_likes_per_post,
       (CAST((200 * (total_comments) + nullif(no_of_posts, 0)) // (2 * nullif(no_of_posts, 0)) AS DOUBLE) / 100) AS avg_comments_per_post
FROM per_tag
ORDER BY avg_likes_per_post DESC
