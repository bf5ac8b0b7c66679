SELECT country, video_id, (row_number() OVER (PARTITION BY country, video_id ORDER BY anchor))::INT AS run_number,
       min(trending_day) AS first_day, max(trending_day) AS last_day, count(*)::INT AS days_listed,
       max(views) AS peak_views
FROM (
    SELECT *, trending_day - (row_number() OVER (PARTITION BY country, video_id ORDER BY trending_day))::INT AS anchor
    FROM daily_views
)
GROUP BY country, video_id, anchor
