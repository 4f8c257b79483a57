WITH owners AS (
    SELECT DISTINCT id AS photo_id, user_id AS owner_id
    FROM photos
    WHERE id IS NOT NULL AND user_id IS NOT NULL
),
events AS (
    SELECT DISTINCT user_id AS engager_id, photo_id, 1 AS is_like
    FROM likes
    WHERE user_id IS NOT NULL AND photo_id IS NOT NULL
    UNION ALL
    SELECT user_id, photo_id, 0
    FROM comments
    WHERE user_id IS NOT NULL AND photo_id IS NOT NULL
),
connected AS (
    SELECT DISTINCT least(follower_id, followee_id) AS lo, greatest(follower_id, followee_id) AS hi
    FROM follows
    WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
),
received AS (
    SELECT o.owner_id, e.is_like, c.lo IS NOT NULL AS from_connection
    FROM events e
    JOIN owners o ON e.photo_id = o.photo_id
    LEFT JOIN connected c
      ON c.lo = least(o.owner_id, e.engager_id) AND c.hi = greatest(o.owner_id, e.engager_id)
    WHERE e.engager_id <> o.owner_id
)
SELECT owner_id AS user_id,
       CAST(sum(is_like) AS BIGINT) AS likes_received,
       CAST(sum(1 - is_like) AS BIGINT) AS comments_received,
       CAST(sum(CASE WHEN from_connection AND is_like = 1 THEN 1 ELSE 0 END) AS BIGINT) AS connected_likes,
       CAST(sum(CASE WHEN from_connection AND is_like = 0 THEN 1 ELSE 0 END) AS BIGINT) AS connected_comments,
       CAST(sum(CASE WHEN from_connection THEN 1 ELSE 0 END) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS connection_share
FROM received
GROUP BY owner_id
