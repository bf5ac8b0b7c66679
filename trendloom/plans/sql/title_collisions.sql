SELECT country, title, count(DISTINCT video_id) AS videos, count(DISTINCT channel_title) AS channels,
       count(*) AS row_count, min(video_rate) AS min_rate, max(video_rate) AS max_rate
FROM (
    SELECT *, avg(rate) OVER (PARTITION BY country, title, video_id) AS video_rate
    FROM snapshots
    WHERE video_id IS NOT NULL AND title IS NOT NULL
)
GROUP BY country, title
HAVING videos > 1
