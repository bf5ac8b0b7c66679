SELECT country, category, count(*) FILTER (wait >= 0) AS videos, count(*) FILTER (wait < 0) AS early_videos,
       quantile_cont(wait, 0.5) FILTER (wait >= 0) AS median_days, quantile_cont(wait, 0.9) FILTER (wait >= 0) AS p90_days
FROM (
    SELECT country, min(category) AS category, min(trending_day) - min(upload_time)::DATE AS wait
    FROM listings
    WHERE upload_time IS NOT NULL
    GROUP BY country, video_id
)
GROUP BY country, category
