SELECT id, comment_text, user_id, photo_id, created_at
FROM comments
