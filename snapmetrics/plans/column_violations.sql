SELECT * FROM (
SELECT 'users' AS table_name, 'id' AS column_name, 'null' AS rule, count(*) AS n FROM users WHERE id IS NULL
UNION ALL
SELECT 'users' AS table_name, 'username' AS column_name, 'null' AS rule, count(*) AS n FROM users WHERE username IS NULL
UNION ALL
SELECT 'photos' AS table_name, 'id' AS column_name, 'null' AS rule, count(*) AS n FROM photos WHERE id IS NULL
UNION ALL
SELECT 'photos' AS table_name, 'image_url' AS column_name, 'null' AS rule, count(*) AS n FROM photos WHERE image_url IS NULL
UNION ALL
SELECT 'photos' AS table_name, 'user_id' AS column_name, 'null' AS rule, count(*) AS n FROM photos WHERE user_id IS NULL
UNION ALL
SELECT 'comments' AS table_name, 'id' AS column_name, 'null' AS rule, count(*) AS n FROM comments WHERE id IS NULL
UNION ALL
SELECT 'comments' AS table_name, 'comment_text' AS column_name, 'null' AS rule, count(*) AS n FROM comments WHERE comment_text IS NULL
UNION ALL
SELECT 'comments' AS table_name, 'user_id' AS column_name, 'null' AS rule, count(*) AS n FROM comments WHERE user_id IS NULL
UNION ALL
SELECT 'comments' AS table_name, 'photo_id' AS column_name, 'null' AS rule, count(*) AS n FROM comments WHERE photo_id IS NULL
UNION ALL
SELECT 'likes' AS table_name, 'user_id' AS column_name, 'null' AS rule, count(*) AS n FROM likes WHERE user_id IS NULL
UNION ALL
SELECT 'likes' AS table_name, 'photo_id' AS column_name, 'null' AS rule, count(*) AS n FROM likes WHERE photo_id IS NULL
UNION ALL
SELECT 'follows' AS table_name, 'follower_id' AS column_name, 'null' AS rule, count(*) AS n FROM follows WHERE follower_id IS NULL
UNION ALL
SELECT 'follows' AS table_name, 'followee_id' AS column_name, 'null' AS rule, count(*) AS n FROM follows WHERE followee_id IS NULL
UNION ALL
SELECT 'tags' AS table_name, 'id' AS column_name, 'null' AS rule, count(*) AS n FROM tags WHERE id IS NULL
UNION ALL
SELECT 'tags' AS table_name, 'tag_name' AS column_name, 'null' AS rule, count(*) AS n FROM tags WHERE tag_name IS NULL
UNION ALL
SELECT 'photo_tags' AS table_name, 'photo_id' AS column_name, 'null' AS rule, count(*) AS n FROM photo_tags WHERE photo_id IS NULL
UNION ALL
SELECT 'photo_tags' AS table_name, 'tag_id' AS column_name, 'null' AS rule, count(*) AS n FROM photo_tags WHERE tag_id IS NULL
UNION ALL
SELECT 'users', 'username', 'too_long', count(*) FROM users WHERE length(username) > 255
UNION ALL
SELECT 'photos', 'image_url', 'too_long', count(*) FROM photos WHERE length(image_url) > 355
UNION ALL
SELECT 'comments', 'comment_text', 'too_long', count(*) FROM comments WHERE length(comment_text) > 255
UNION ALL
SELECT 'tags', 'tag_name', 'too_long', count(*) FROM tags WHERE length(tag_name) > 255
)
WHERE n > 0
