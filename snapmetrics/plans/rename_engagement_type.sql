SELECT id,
       user_id,
       CASE WHEN lower(engagement_type) = 'like' THEN 'Heart' ELSE engagement_type END AS engagement_type
FROM user_interactions
