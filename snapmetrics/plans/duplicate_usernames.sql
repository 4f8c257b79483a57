SELECT min(username) AS username, count(*) AS n
FROM users
GROUP BY lower(username)
HAVING count(*) > 1
