WITH follow_pairs AS (
    SELECT follower_id, followee_id, min(created_at) AS created_at
    FROM follows
    WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL
    GROUP BY follower_id, followee_id
),
monthly AS (
    SELECT followee_id AS user_id, strftime(created_at, '%Y-%m') AS year_month, count(*) AS new_followers
    FROM follow_pairs
    WHERE created_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT user_id,
       year_month,
       CAST(new_followers AS BIGINT) AS new_followers,
       CAST(sum(new_followers) OVER (PARTITION BY user_id ORDER BY year_month) AS BIGINT) AS total_followers
FROM monthly
