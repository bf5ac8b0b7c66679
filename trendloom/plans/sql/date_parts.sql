SELECT country, video_id, trending_date, publish_time, trending_day, upload_time, trending_year, upload_year
FROM snapshots
