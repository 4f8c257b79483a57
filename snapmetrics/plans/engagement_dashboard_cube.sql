WITH media AS (SELECT photo_id, min(lower(trim(media_type))) AS media_type FROM photo_media GROUP BY photo_id),
events AS (
    SELECT id AS photo_id, user_id, created_dat AS at, 1 AS p, 0 AS l, 0 AS c FROM photos
    UNION ALL
    SELECT photo_id, user_id, min(created_at), 0, 1, 0 FROM likes
    WHERE user_id IS NOT NULL AND photo_id IS NOT NULL GROUP BY photo_id, user_id
    UNION ALL
    SELECT photo_id, user_id, created_at, 0, 0, 1 FROM comments
)
SELECT strftime(e.at, '%Y-%m') AS year_month, coalesce(m.media_type, 'unknown') AS media_type, hour(e.at) AS hour_of_day,
       sum(p)::BIGINT AS posts, sum(l)::BIGINT AS likes, sum(c)::BIGINT AS comments, count(DISTINCT e.user_id) AS active_accounts
FROM events e LEFT JOIN media m ON m.photo_id = e.photo_id
WHERE e.at IS NOT NULL
GROUP BY CUBE (1, 2, 3)
