WITH passing AS (
    SELECT 'users' AS table_name, count(*) AS read_rows,
           count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND username IS NOT NULL AND length(username) <= 255) AS loaded_rows
    FROM users
    UNION ALL
    SELECT 'photos', count(*),
           count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND image_url IS NOT NULL AND length(image_url) <= 355
                                       AND user_id IS NOT NULL)
    FROM photos
    UNION ALL
    SELECT 'comments', count(*),
           count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND comment_text IS NOT NULL AND length(comment_text) <= 255
                                       AND user_id IS NOT NULL AND photo_id IS NOT NULL)
    FROM comments
    UNION ALL
    SELECT 'likes', count(*),
           count(DISTINCT (user_id, photo_id)) FILTER (WHERE user_id IS NOT NULL AND photo_id IS NOT NULL)
    FROM likes
    UNION ALL
    SELECT 'follows', count(*),
           count(DISTINCT (follower_id, followee_id)) FILTER (WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL)
    FROM follows
    UNION ALL
    SELECT 'tags', count(*),
           count(DISTINCT lower(tag_name)) FILTER (WHERE id IS NOT NULL AND tag_name IS NOT NULL AND length(tag_name) <= 255)
    FROM tags
    UNION ALL
    SELECT 'photo_tags', count(*),
           count(DISTINCT (photo_id, tag_id)) FILTER (WHERE photo_id IS NOT NULL AND tag_id IS NOT NULL)
    FROM photo_tags
    UNION ALL
    SELECT 'user_interactions', count(*), count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END)
    FROM user_interactions
)
SELECT table_name, read_rows AS rows_read, loaded_rows AS rows_loaded, read_rows - loaded_rows AS rows_quarantined
FROM passing
