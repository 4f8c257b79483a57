WITH logged AS (
    SELECT DISTINCT t.photo_id, i.user_id,
           CASE WHEN lower(trim(i.engagement_type)) = 'comment' THEN 'comment' ELSE 'like' END AS kind
    FROM user_interactions i
    JOIN interaction_targets t ON t.interaction_id = i.id
    WHERE lower(trim(i.engagement_type)) IN ('like', 'heart', 'comment') AND t.photo_id IS NOT NULL AND i.user_id IS NOT NULL
),
stored AS (
    SELECT photo_id, user_id, 'like' AS kind FROM likes WHERE photo_id IS NOT NULL AND user_id IS NOT NULL
    UNION
    SELECT photo_id, user_id, 'comment' FROM comments WHERE photo_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT coalesce(l.photo_id, s.photo_id) AS photo_id, coalesce(l.kind, s.kind) AS kind,
       count(*) FILTER (WHERE l.kind IS NOT NULL AND s.kind IS NOT NULL) AS in_both,
       count(*) FILTER (WHERE s.kind IS NULL) AS only_in_log,
       count(*) FILTER (WHERE l.kind IS NULL) AS only_in_table
FROM logged l FULL JOIN stored s ON s.photo_id = l.photo_id AND s.user_id = l.user_id AND s.kind = l.kind
GROUP BY 1, 2
