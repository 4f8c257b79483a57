WITH posts AS (SELECT user_id, count(*) AS n FROM photos GROUP BY user_id)
SELECT u.id AS user_id, u.username, CAST(coalesce(p.n, 0) AS BIGINT) AS total_posts
FROM users u LEFT JOIN posts p ON p.user_id = u.id
ORDER BY total_posts DESC
