SELECT u.id, u.username
FROM users u
WHERE NOT EXISTS (SELECT 1 FROM likes l WHERE l.user_id = u.id)
