SELECT 'users' AS table_name, id AS id1, CAST(NULL AS BIGINT) AS id2 FROM users WHERE created_at IS NULL
UNION ALL SELECT 'photos', id, NULL FROM photos WHERE created_dat IS NULL
UNION ALL SELECT 'comments', id, NULL FROM comments WHERE created_at IS NULL
UNION ALL SELECT 'likes', user_id, photo_id FROM likes WHERE created_at IS NULL
UNION ALL SELECT 'follows', follower_id, followee_id FROM follows WHERE created_at IS NULL
UNION ALL SELECT 'tags', id, NULL FROM tags WHERE created_at IS NULL
