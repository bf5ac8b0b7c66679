SELECT country, video_id, trending_date, category_id, category
FROM snapshots
