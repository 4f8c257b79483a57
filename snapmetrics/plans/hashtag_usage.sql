WITH tag_uses AS (
    SELECT DISTINCT pt.photo_id, pt.tag_id, t.tag_name
    FROM photo_tags pt
    JOIN tags t ON t.id = pt.tag_id
    WHERE pt.photo_id IS NOT NULL
)
SELECT tag_name, count(*) AS total_usage
FROM tag_uses
GROUP BY tag_name
ORDER BY total_usage DESC
