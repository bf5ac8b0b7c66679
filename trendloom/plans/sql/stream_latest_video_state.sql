SELECT country, video_id, update_id, fetched_at, title, views, rate AS engagement_rate,
       min(fetched_at) OVER video AS first_fetched_at, max(views) OVER video AS peak_views
FROM readings
WHERE video_id IS NOT NULL
WINDOW video AS (PARTITION BY country, video_id)
QUALIFY row_number() OVER (PARTITION BY country, video_id ORDER BY fetched_at DESC, update_id DESC) = 1
