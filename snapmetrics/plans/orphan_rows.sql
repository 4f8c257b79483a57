SELECT 'photos' AS table_name, 'user_id' AS column_name, user_id AS missing_id, count(*) AS n FROM photos WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'comments' AS table_name, 'user_id' AS column_name, user_id AS missing_id, count(*) AS n FROM comments WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'comments' AS table_name, 'photo_id' AS column_name, photo_id AS missing_id, count(*) AS n FROM comments WHERE photo_id IS NOT NULL AND photo_id NOT IN (SELECT id FROM photos WHERE id IS NOT NULL) GROUP BY photo_id
UNION ALL
SELECT 'likes' AS table_name, 'user_id' AS column_name, user_id AS missing_id, count(*) AS n FROM likes WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'likes' AS table_name, 'photo_id' AS column_name, photo_id AS missing_id, count(*) AS n FROM likes WHERE photo_id IS NOT NULL AND photo_id NOT IN (SELECT id FROM photos WHERE id IS NOT NULL) GROUP BY photo_id
UNION ALL
SELECT 'follows' AS table_name, 'follower_id' AS column_name, follower_id AS missing_id, count(*) AS n FROM follows WHERE follower_id IS NOT NULL AND follower_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY follower_id
UNION ALL
SELECT 'follows' AS table_name, 'followee_id' AS column_name, followee_id AS missing_id, count(*) AS n FROM follows WHERE followee_id IS NOT NULL AND followee_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY followee_id
UNION ALL
SELECT 'photo_tags' AS table_name, 'photo_id' AS column_name, photo_id AS missing_id, count(*) AS n FROM photo_tags WHERE photo_id IS NOT NULL AND photo_id NOT IN (SELECT id FROM photos WHERE id IS NOT NULL) GROUP BY photo_id
UNION ALL
SELECT 'photo_tags' AS table_name, 'tag_id' AS column_name, tag_id AS missing_id, count(*) AS n FROM photo_tags WHERE tag_id IS NOT NULL AND tag_id NOT IN (SELECT id FROM tags WHERE id IS NOT NULL) GROUP BY tag_id
