SELECT *, views_gained / (trending_day - previous_day) AS gain_per_day
FROM (
    SELECT *, lag(trending_day) OVER video AS previous_day, views - lag(views) OVER video AS views_gained
    FROM daily_views
    WHERE views IS NOT NULL
    WINDOW video AS (PARTITION BY country, video_id ORDER BY trending_day)
)
