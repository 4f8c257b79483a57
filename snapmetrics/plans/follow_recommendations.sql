WITH edges AS (
    SELECT DISTINCT follower_id AS a, followee_id AS b
    FROM follows WHERE follower_id <> followee_id
),
paths AS (
    SELECT one.a, two.b AS c, count(*) AS common_follows
    FROM edges one
    JOIN edges two ON one.b = two.a
    WHERE one.a <> two.b
    GROUP BY one.a, two.b
),
ranked AS (
    SELECT a, c, common_follows, row_number() OVER (PARTITION BY a ORDER BY common_follows DESC, c) AS rank
    FROM paths
    WHERE a IN (SELECT id FROM users) AND c IN (SELECT id FROM users)
      AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.a = paths.a AND e.b = paths.c)
)
SELECT a AS user_id, rank, c AS recommended_id, common_follows
FROM ranked WHERE rank <= 10
