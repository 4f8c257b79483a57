WITH marked AS (
    SELECT user_id,
           comment_text,
           comment_text IS NULL OR trim(comment_text, ' ') = '' AS empty,
           coalesce(length(comment_text), 0) AS len
    FROM comments
    WHERE user_id IS NOT NULL
),
per_user AS (
    SELECT user_id,
           count(*) AS comments,
           count(*) FILTER (WHERE empty) AS empty_comments,
           count(*) FILTER (WHERE NOT empty) AS non_empty,
           count(DISTINCT CASE WHEN NOT empty THEN lower(comment_text) END) AS texts,
           sum(len) AS chars,
           max(len) AS max_length
    FROM marked
    GROUP BY user_id
)
SELECT user_id,
       CAST(comments AS BIGINT) AS comments,
       CAST(empty_comments AS BIGINT) AS empty_comments,
       CAST(non_empty - texts AS BIGINT) AS repeated_comments,
       CAST((200 * chars + comments) // (2 * comments) AS DOUBLE) / 100 AS avg_length,
       CAST(max_length AS BIGINT) AS max_length
FROM per_user
