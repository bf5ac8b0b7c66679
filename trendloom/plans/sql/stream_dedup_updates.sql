SELECT DISTINCT update_id, fetched_at, country, video_id, trending_day, views, likes, comment_count,
       received_at > fetched_at + INTERVAL 1 HOUR AS is_late
FROM readings
