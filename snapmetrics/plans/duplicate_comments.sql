SELECT user_id, photo_id, min(comment_text) AS comment_text, count(*) AS n
FROM comments
GROUP BY user_id, photo_id, lower(comment_text)
HAVING count(*) > 1
