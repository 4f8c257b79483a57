SELECT user_id, min(image_url) AS image_url, count(*) AS n
FROM photos
GROUP BY user_id, lower(image_url)
HAVING count(*) > 1
