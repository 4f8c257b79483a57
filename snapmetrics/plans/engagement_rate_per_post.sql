WITH like_pairs AS (
    SELECT user_id, photo_id, min(created_at) AS created_at
    FROM likes
    WHERE user_id IS NOT NULL AND photo_id IS NOT NULL
    GROUP BY user_id, photo_id
),
likes_per_post AS (SELECT photo_id, count(*) AS n FROM like_pairs GROUP BY photo_id),
comments_per_post AS (SELECT photo_id, count(*) AS n FROM comments GROUP BY photo_id),
per_owner AS (
    SELECT p.user_id,
           count(*) AS count_post,
           sum(coalesce(l.n, 0)) AS likes_got,
           sum(coalesce(c.n, 0)) AS comments_got
    FROM photos p
    LEFT JOIN likes_per_post l ON l.photo_id = p.id
    LEFT JOIN comments_per_post c ON c.photo_id = p.id
    GROUP BY p.user_id
),
summary AS (
    SELECT u.id AS user_id,
           CAST(coalesce(o.count_post, 0) AS BIGINT) AS count_post,
           CAST(coalesce(o.likes_got, 0) AS BIGINT) AS likes_got,
           CAST(coalesce(o.comments_got, 0) AS BIGINT) AS comments_got
    FROM users u
    LEFT JOIN per_owner o ON o.user_id = u.id
)
SELECT *, coalesce((CAST((20000 * (likes_got + comments_got) + nullif(count_post, 0)) // (2 * nullif(count_post, 0)) AS DOUBLE) / 10000), 0.0) AS engagement_rate_per_post
FROM summary
