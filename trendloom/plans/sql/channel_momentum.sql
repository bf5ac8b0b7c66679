WITH videos AS (
    SELECT channel_title, video_id, min(trending_day) AS first_day, max(views) AS peak_views
    FROM listings
    WHERE channel_title IS NOT NULL AND views IS NOT NULL
    GROUP BY ALL
)
SELECT *, peak_views / nullif(prior_mean_views, 0) AS momentum
FROM (
    SELECT *, count(*) OVER earlier AS prior_videos, avg(peak_views) OVER earlier AS prior_mean_views
    FROM videos
    WINDOW earlier AS (
        PARTITION BY channel_title ORDER BY first_day
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
