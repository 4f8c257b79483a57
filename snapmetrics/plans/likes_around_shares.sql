WITH shares AS (
    SELECT t.photo_id, t.created_at AS at
    FROM user_interactions i
    JOIN interaction_targets t ON t.interaction_id = i.id
    WHERE lower(trim(i.engagement_type)) = 'share' AND t.photo_id IS NOT NULL AND t.created_at IS NOT NULL
),
firsts AS (
    SELECT user_id, photo_id, min(created_at) AS at
    FROM likes WHERE user_id IS NOT NULL AND photo_id IS NOT NULL
    GROUP BY user_id, photo_id
),
near AS (
    SELECT s.photo_id,
           count(*) FILTER (WHERE l.at < s.at) AS likes_before,
           count(*) FILTER (WHERE l.at >= s.at) AS likes_after
    FROM shares s
    JOIN firsts l ON l.photo_id = s.photo_id AND l.at >= s.at - INTERVAL 24 HOUR AND l.at < s.at + INTERVAL 24 HOUR
    GROUP BY s.photo_id
),
per_post AS (SELECT photo_id, count(*) AS shares FROM shares GROUP BY photo_id)
SELECT p.photo_id, p.shares, coalesce(n.likes_before, 0) AS likes_before, coalesce(n.likes_after, 0) AS likes_after
FROM per_post p LEFT JOIN near n ON n.photo_id = p.photo_id
