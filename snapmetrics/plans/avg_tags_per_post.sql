WITH uses AS (
    SELECT DISTINCT photo_id, tag_id FROM photo_tags WHERE photo_id IN (SELECT id FROM photos)
)
SELECT (CAST((20000 * ((SELECT count(*) FROM uses)) + nullif(count(*), 0)) // (2 * nullif(count(*), 0)) AS DOUBLE) / 10000) AS average_number_of_tags_per_post
FROM photos
