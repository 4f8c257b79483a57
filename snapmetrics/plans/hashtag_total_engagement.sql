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
)
SELECT u.tag_name,
       CAST(sum(coalesce(l.n, 0)) AS BIGINT) AS likes,
       CAST(sum(coalesce(c.n, 0)) AS BIGINT) AS comments,
       CAST(sum(coalesce(l.n, 0) + coalesce(c.n, 0)) AS BIGINT) AS total_engagement
FROM tag_uses u
LEFT JOIN likes_per_post l ON l.photo_id = u.photo_id
LEFT JOIN comments_per_post c ON c.photo_id = u.photo_id
GROUP BY u.tag_name
ORDER BY total_engagement DESC
