SELECT photo_id, count(DISTINCT user_id) AS total_likes
FROM likes
WHERE photo_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY photo_id
ORDER BY total_likes DESC
