SELECT country, trending_year, upload_year, category, title, video_count, engagement_rate, last_day
FROM title_groups
