WITH like_pairs AS (
    SELECT user_id, photo_id, min(created_at) AS created_at
    FROM likes
    WHERE user_id IS NOT NULL AND photo_id IS NOT NULL
    GROUP BY user_id, photo_id
),
l AS (SELECT hour(created_at) AS h, count(*) AS n FROM like_pairs WHERE created_at IS NOT NULL GROUP BY 1),
c AS (SELECT hour(created_at) AS h, count(*) AS n FROM comments WHERE created_at IS NOT NULL GROUP BY 1),
p AS (SELECT hour(created_dat) AS h, count(*) AS n FROM photos WHERE created_dat IS NOT NULL GROUP BY 1)
SELECT CAST(l.h AS BIGINT) AS posting_hour, l.n AS total_likes, c.n AS total_comments, p.n AS total_post
FROM l JOIN c ON c.h = l.h JOIN p ON p.h = l.h
ORDER BY posting_hour
