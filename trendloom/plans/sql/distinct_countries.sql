SELECT DISTINCT country
FROM trending_videos
