WITH like_pairs AS (
    SELECT user_id, photo_id, min(created_at) AS created_at
    FROM likes
    WHERE user_id IS NOT NULL AND photo_id IS NOT NULL
    GROUP BY user_id, photo_id
),
likes_per_post AS (SELECT photo_id, count(*) AS n FROM like_pairs GROUP BY photo_id),
comments_per_post AS (SELECT photo_id, count(*) AS n FROM comments WHERE photo_id IS NOT NULL GROUP BY photo_id),
tags_per_post AS (SELECT photo_id, count(DISTINCT tag_id) AS n FROM photo_tags GROUP BY photo_id)
SELECT p.id AS photo_id,
       p.user_id AS owner_id,
       CAST(coalesce(l.n, 0) AS BIGINT) AS likes,
       CAST(coalesce(c.n, 0) AS BIGINT) AS comments,
       CAST(coalesce(t.n, 0) AS BIGINT) AS tag_uses
FROM photos p
LEFT JOIN likes_per_post l ON l.photo_id = p.id
LEFT JOIN comments_per_post c ON c.photo_id = p.id
LEFT JOIN tags_per_post t ON t.photo_id = p.id
