SELECT 'engagement_rate' AS table_name, country, trending_year, upload_year, category, title AS label, video_count AS n,
       mean_views AS avg_views, mean_likes AS avg_likes, mean_comments AS avg_comments,
       mean_reactions AS avg_likes_plus_comments
FROM delivered_title_groups
UNION ALL BY NAME
SELECT 'category_count' AS table_name, country, category, count(*) AS n
FROM delivered_title_groups
GROUP BY ALL
UNION ALL BY NAME
SELECT 'tag_count' AS table_name, country, upload_year, label, count(*) AS n
FROM (SELECT country, upload_year, unnest(raw_tags) AS label FROM delivered)
GROUP BY ALL
