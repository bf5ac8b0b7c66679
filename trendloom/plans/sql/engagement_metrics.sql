SELECT country, trending_year, upload_year, category, title,
       video_count, avg_views, avg_likes, avg_comments, engagement_rate
FROM title_groups
