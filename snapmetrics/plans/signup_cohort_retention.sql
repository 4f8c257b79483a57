WITH like_pairs AS (
    SELECT user_id, photo_id, min(created_at) AS created_at
    FROM likes
    WHERE user_id IS NOT NULL AND photo_id IS NOT NULL
    GROUP BY user_id, photo_id
),
cohorts AS (
    SELECT id AS user_id, year(created_at) * 12 + month(created_at) - 1 AS cohort
    FROM users WHERE id IS NOT NULL AND created_at IS NOT NULL
),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort),
events AS (
    SELECT user_id, created_dat AS created_at FROM photos
    UNION ALL SELECT user_id, created_at FROM like_pairs
    UNION ALL SELECT user_id, created_at FROM comments
),
active AS (
    SELECT DISTINCT user_id, year(created_at) * 12 + month(created_at) - 1 AS active
    FROM events WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
per_month AS (
    SELECT c.cohort, a.active, count(*) AS active_users
    FROM active a JOIN cohorts c ON c.user_id = a.user_id
    WHERE a.active >= c.cohort
    GROUP BY c.cohort, a.active
)
SELECT printf('%04d-%02d', p.cohort // 12, p.cohort % 12 + 1) AS cohort_month,
       printf('%04d-%02d', p.active // 12, p.active % 12 + 1) AS activity_month,
       CAST(p.active - p.cohort AS BIGINT) AS months_since_signup,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(p.active_users AS BIGINT) AS active_users,
       CAST((20000 * p.active_users + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE) / 10000 AS retention
FROM per_month p JOIN sizes s ON s.cohort = p.cohort
