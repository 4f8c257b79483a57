SELECT 'users' AS table_name, 'id' AS column_name, 'bigint' AS data_type, false AS nullable, true AS in_key, count(*) FILTER (WHERE id IS NULL) AS null_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'username' AS column_name, 'string' AS data_type, false AS nullable, false AS in_key, count(*) FILTER (WHERE username IS NULL) AS null_count FROM users
UNION ALL
SELECT 'users' AS table_name, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, true AS nullable, false AS in_key, count(*) FILTER (WHERE created_at IS NULL) AS null_count FROM users
UNION ALL
SELECT 'photos' AS table_name, 'id' AS column_name, 'bigint' AS data_type, false AS nullable, true AS in_key, count(*) FILTER (WHERE id IS NULL) AS null_count FROM photos
UNION ALL
SELECT 'photos' AS table_name, 'image_url' AS column_name, 'string' AS data_type, false AS nullable, false AS in_key, count(*) FILTER (WHERE image_url IS NULL) AS null_count FROM photos
UNION ALL
SELECT 'photos' AS table_name, 'user_id' AS column_name, 'bigint' AS data_type, false AS nullable, false AS in_key, count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM photos
UNION ALL
SELECT 'photos' AS table_name, 'created_dat' AS column_name, 'timestamp_ntz' AS data_type, true AS nullable, false AS in_key, count(*) FILTER (WHERE created_dat IS NULL) AS null_count FROM photos
UNION ALL
SELECT 'comments' AS table_name, 'id' AS column_name, 'bigint' AS data_type, false AS nullable, true AS in_key, count(*) FILTER (WHERE id IS NULL) AS null_count FROM comments
UNION ALL
SELECT 'comments' AS table_name, 'comment_text' AS column_name, 'string' AS data_type, false AS nullable, false AS in_key, count(*) FILTER (WHERE comment_text IS NULL) AS null_count FROM comments
UNION ALL
SELECT 'comments' AS table_name, 'user_id' AS column_name, 'bigint' AS data_type, false AS nullable, false AS in_key, count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM comments
UNION ALL
SELECT 'comments' AS table_name, 'photo_id' AS column_name, 'bigint' AS data_type, false AS nullable, false AS in_key, count(*) FILTER (WHERE photo_id IS NULL) AS null_count FROM comments
UNION ALL
SELECT 'comments' AS table_name, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, true AS nullable, false AS in_key, count(*) FILTER (WHERE created_at IS NULL) AS null_count FROM comments
UNION ALL
SELECT 'likes' AS table_name, 'user_id' AS column_name, 'bigint' AS data_type, false AS nullable, true AS in_key, count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM likes
UNION ALL
SELECT 'likes' AS table_name, 'photo_id' AS column_name, 'bigint' AS data_type, false AS nullable, true AS in_key, count(*) FILTER (WHERE photo_id IS NULL) AS null_count FROM likes
UNION ALL
SELECT 'likes' AS table_name, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, true AS nullable, false AS in_key, count(*) FILTER (WHERE created_at IS NULL) AS null_count FROM likes
UNION ALL
SELECT 'follows' AS table_name, 'follower_id' AS column_name, 'bigint' AS data_type, false AS nullable, true AS in_key, count(*) FILTER (WHERE follower_id IS NULL) AS null_count FROM follows
UNION ALL
SELECT 'follows' AS table_name, 'followee_id' AS column_name, 'bigint' AS data_type, false AS nullable, true AS in_key, count(*) FILTER (WHERE followee_id IS NULL) AS null_count FROM follows
UNION ALL
SELECT 'follows' AS table_name, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, true AS nullable, false AS in_key, count(*) FILTER (WHERE created_at IS NULL) AS null_count FROM follows
UNION ALL
SELECT 'tags' AS table_name, 'id' AS column_name, 'bigint' AS data_type, false AS nullable, true AS in_key, count(*) FILTER (WHERE id IS NULL) AS null_count FROM tags
UNION ALL
SELECT 'tags' AS table_name, 'tag_name' AS column_name, 'string' AS data_type, false AS nullable, false AS in_key, count(*) FILTER (WHERE tag_name IS NULL) AS null_count FROM tags
UNION ALL
SELECT 'tags' AS table_name, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, true AS nullable, false AS in_key, count(*) FILTER (WHERE created_at IS NULL) AS null_count FROM tags
UNION ALL
SELECT 'photo_tags' AS table_name, 'photo_id' AS column_name, 'bigint' AS data_type, false AS nullable, true AS in_key, count(*) FILTER (WHERE photo_id IS NULL) AS null_count FROM photo_tags
UNION ALL
SELECT 'photo_tags' AS table_name, 'tag_id' AS column_name, 'bigint' AS data_type, false AS nullable, true AS in_key, count(*) FILTER (WHERE tag_id IS NULL) AS null_count FROM photo_tags
UNION ALL
SELECT 'user_interactions' AS table_name, 'id' AS column_name, 'bigint' AS data_type, true AS nullable, true AS in_key, count(*) FILTER (WHERE id IS NULL) AS null_count FROM user_interactions
UNION ALL
SELECT 'user_interactions' AS table_name, 'user_id' AS column_name, 'bigint' AS data_type, true AS nullable, false AS in_key, count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM user_interactions
UNION ALL
SELECT 'user_interactions' AS table_name, 'engagement_type' AS column_name, 'string' AS data_type, true AS nullable, false AS in_key, count(*) FILTER (WHERE engagement_type IS NULL) AS null_count FROM user_interactions
