SELECT 'users' AS table_name, 'id' AS key, (SELECT count(*) FROM (SELECT id FROM users GROUP BY id HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'photos' AS table_name, 'id' AS key, (SELECT count(*) FROM (SELECT id FROM photos GROUP BY id HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'comments' AS table_name, 'id' AS key, (SELECT count(*) FROM (SELECT id FROM comments GROUP BY id HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'likes' AS table_name, 'user_id,photo_id' AS key, (SELECT count(*) FROM (SELECT user_id, photo_id FROM likes GROUP BY user_id, photo_id HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'follows' AS table_name, 'follower_id,followee_id' AS key, (SELECT count(*) FROM (SELECT follower_id, followee_id FROM follows GROUP BY follower_id, followee_id HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'tags' AS table_name, 'id' AS key, (SELECT count(*) FROM (SELECT id FROM tags GROUP BY id HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'tags' AS table_name, 'tag_name' AS key, (SELECT count(*) FROM (SELECT lower(tag_name) FROM tags GROUP BY lower(tag_name) HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'photo_tags' AS table_name, 'photo_id,tag_id' AS key, (SELECT count(*) FROM (SELECT photo_id, tag_id FROM photo_tags GROUP BY photo_id, tag_id HAVING count(*) > 1)) AS duplicate_keys
