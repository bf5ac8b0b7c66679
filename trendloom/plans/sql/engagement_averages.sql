SELECT country, trending_year, upload_year, category, title, video_count,
       mean_views AS avg_views, mean_likes AS avg_likes, mean_comments AS avg_comments,
       mean_reactions AS avg_likes_plus_comments
FROM title_groups
