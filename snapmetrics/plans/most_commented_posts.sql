SELECT photo_id, count(*) AS total_comments
FROM comments
WHERE photo_id IS NOT NULL
GROUP BY photo_id
ORDER BY total_comments DESC
