WITH archived AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (
        PARTITION BY country, video_id, trending_day ORDER BY views DESC, likes DESC, comment_count DESC, title DESC
    ) = 1
)
SELECT country, video_id, trending_day, r.title, r.views, r.likes, r.comment_count, update_id,
       CASE WHEN a.country IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM newest_readings AS r LEFT JOIN archived AS a USING (country, video_id, trending_day)
UNION ALL
SELECT country, video_id, trending_day, title, views, likes, comment_count, NULL, 'kept'
FROM archived ANTI JOIN newest_readings USING (country, video_id, trending_day)
