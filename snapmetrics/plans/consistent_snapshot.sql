WITH posts AS (SELECT * FROM photos WHERE user_id IS NULL OR user_id IN (SELECT id FROM users)),
counts AS (
    SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS n, (SELECT count(*) FROM users) AS kept
    UNION ALL SELECT 'tags', (SELECT count(*) FROM tags), (SELECT count(*) FROM tags)
    UNION ALL SELECT 'photos', (SELECT count(*) FROM photos), (SELECT count(*) FROM posts)
    UNION ALL SELECT 'likes', (SELECT count(*) FROM likes), (SELECT count(*) FROM likes
        WHERE (user_id IS NULL OR user_id IN (SELECT id FROM users)) AND (photo_id IS NULL OR photo_id IN (SELECT id FROM posts)))
    UNION ALL SELECT 'comments', (SELECT count(*) FROM comments), (SELECT count(*) FROM comments
        WHERE (user_id IS NULL OR user_id IN (SELECT id FROM users)) AND (photo_id IS NULL OR photo_id IN (SELECT id FROM posts)))
    UNION ALL SELECT 'follows', (SELECT count(*) FROM follows), (SELECT count(*) FROM follows
        WHERE (follower_id IS NULL OR follower_id IN (SELECT id FROM users)) AND (followee_id IS NULL OR followee_id IN (SELECT id FROM users)))
    UNION ALL SELECT 'photo_tags', (SELECT count(*) FROM photo_tags), (SELECT count(*) FROM photo_tags
        WHERE (photo_id IS NULL OR photo_id IN (SELECT id FROM posts)) AND (tag_id IS NULL OR tag_id IN (SELECT id FROM tags)))
)
SELECT table_name, n AS rows_read, kept AS rows_kept, n - kept AS rows_removed FROM counts
