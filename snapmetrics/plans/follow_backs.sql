WITH follow_pairs AS (
    SELECT follower_id, followee_id, min(created_at) AS created_at
    FROM follows
    WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL
    GROUP BY follower_id, followee_id
)
SELECT f1.followee_id AS user_a,
       f1.follower_id AS user_b,
       f1.created_at AS first_follow_time,
       f2.created_at AS follow_back_time
FROM follow_pairs f1
JOIN follow_pairs f2 ON f2.follower_id = f1.followee_id AND f2.followee_id = f1.follower_id
WHERE f2.created_at > f1.created_at
