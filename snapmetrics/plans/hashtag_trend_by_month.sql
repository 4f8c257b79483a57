WITH like_pairs AS (
    SELECT user_id, photo_id, min(created_at) AS created_at
    FROM likes
    WHERE user_id IS NOT NULL AND photo_id IS NOT NULL
    GROUP BY user_id, photo_id
),
tagged AS (
    SELECT DISTINCT t.tag_name, pt.photo_id
    FROM photo_tags pt
    JOIN tags t ON t.id = pt.tag_id
    WHERE pt.photo_id IS NOT NULL
),
events AS (
    SELECT id AS photo_id, strftime(created_dat, '%Y-%m') AS year_month, 1 AS p, 0 AS l, 0 AS c
    FROM photos WHERE id IS NOT NULL AND created_dat IS NOT NULL
    UNION ALL
    SELECT photo_id, strftime(created_at, '%Y-%m'), 0, 1, 0 FROM like_pairs WHERE created_at IS NOT NULL
    UNION ALL
    SELECT photo_id, strftime(created_at, '%Y-%m'), 0, 0, 1
    FROM comments WHERE photo_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT g.tag_name,
       e.year_month,
       CAST(sum(e.p) AS BIGINT) AS posts,
       CAST(sum(e.l) AS BIGINT) AS likes,
       CAST(sum(e.c) AS BIGINT) AS comments,
       CAST(sum(e.l) + sum(e.c) AS BIGINT) AS total_engagement
FROM events e
JOIN tagged g ON g.photo_id = e.photo_id
GROUP BY g.tag_name, e.year_month
