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
    SELECT u.tag_name, (20000 * sum(l.n) + count(*)) // (2 * count(*)) AS avg_units
    FROM tag_uses u JOIN likes_per_post l ON l.photo_id = u.photo_id
    GROUP BY u.tag_name
)
SELECT tag_name, CAST(avg_units AS DOUBLE) / 10000 AS avg_likes
FROM per_tag
WHERE avg_units = (SELECT max(avg_units) FROM per_tag)
