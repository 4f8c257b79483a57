WITH follow_pairs AS (
    SELECT follower_id, followee_id, min(created_at) AS created_at
    FROM follows
    WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL
    GROUP BY follower_id, followee_id
),
followers AS (
    SELECT followee_id AS user_id, count(*) AS followers_count FROM follow_pairs GROUP BY followee_id
),
following AS (
    SELECT follower_id AS user_id, count(*) AS following_count FROM follow_pairs GROUP BY follower_id
)
SELECT * FROM followers
ORDER BY followers_count DESC
