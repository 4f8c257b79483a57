SELECT user_id, photo_id, min(created_at) AS created_at
FROM likes
WHERE user_id IS NOT NULL AND photo_id IS NOT NULL
GROUP BY user_id, photo_id
