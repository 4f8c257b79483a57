WITH like_pairs AS (
    SELECT user_id, photo_id, min(created_at) AS created_at
    FROM likes
    WHERE user_id IS NOT NULL AND photo_id IS NOT NULL
    GROUP BY user_id, photo_id
),
likes_per_post AS (SELECT photo_id, count(*) AS n FROM like_pairs GROUP BY photo_id),
comments_per_post AS (SELECT photo_id, count(*) AS n FROM comments WHERE photo_id IS NOT NULL GROUP BY photo_id),
uses AS (SELECT DISTINCT photo_id, tag_id FROM photo_tags WHERE photo_id IS NOT NULL AND tag_id IS NOT NULL),
per_post AS (
    SELECT u.tag_id,
           count(*) AS total_usage,
           count(p.id) AS no_of_posts,
           sum(coalesce(l.n, 0)) AS likes,
           sum(coalesce(c.n, 0)) AS comments,
           count(*) FILTER (WHERE l.n > 0 AND c.n > 0) AS engaged_posts
    FROM uses u
    LEFT JOIN (SELECT DISTINCT id FROM photos) p ON p.id = u.photo_id
    LEFT JOIN likes_per_post l ON l.photo_id = u.photo_id
    LEFT JOIN comments_per_post c ON c.photo_id = u.photo_id
    GROUP BY u.tag_id
),
likers AS (
    SELECT u.tag_id, count(DISTINCT l.user_id) AS n
    FROM uses u JOIN like_pairs l ON l.photo_id = u.photo_id
    GROUP BY u.tag_id
),
commenters AS (
    SELECT u.tag_id, count(DISTINCT c.user_id) AS n
    FROM uses u JOIN comments c ON c.photo_id = u.photo_id
    GROUP BY u.tag_id
)
SELECT t.tag_name,
       CAST(coalesce(pp.total_usage, 0) AS BIGINT) AS total_usage,
       CAST(coalesce(pp.no_of_posts, 0) AS BIGINT) AS no_of_posts,
       CAST(coalesce(pp.likes, 0) AS BIGINT) AS likes,
       CAST(coalesce(pp.comments, 0) AS BIGINT) AS comments,
       CAST(coalesce(pp.engaged_posts, 0) AS BIGINT) AS engaged_posts,
       CAST(coalesce(lk.n, 0) AS BIGINT) AS distinct_likers,
       CAST(coalesce(cm.n, 0) AS BIGINT) AS distinct_commenters
FROM tags t
LEFT JOIN per_post pp ON pp.tag_id = t.id
LEFT JOIN likers lk ON lk.tag_id = t.id
LEFT JOIN commenters cm ON cm.tag_id = t.id
