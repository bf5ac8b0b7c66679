SELECT country,
       CASE
           WHEN trending_date IS NOT NULL AND trending_day IS NULL THEN 'bad_day'
           WHEN publish_time IS NOT NULL AND upload_time IS NULL THEN 'bad_upload_time'
           WHEN views + likes + comment_count IS NULL OR least(views, likes, comment_count) < 0 THEN 'bad_number'
           WHEN views = 0 THEN 'zero_views'
           WHEN category IS NULL THEN 'no_category'
           ELSE 'ok'
       END AS status,
       count(*) AS row_count
FROM snapshots
GROUP BY ALL
