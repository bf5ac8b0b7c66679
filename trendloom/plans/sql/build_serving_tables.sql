SELECT 'engagement_metrics' AS table_name, country, trending_year, upload_year, category, title AS label,
       video_count AS n, avg_views, avg_likes, avg_comments, engagement_rate
FROM title_groups
UNION ALL BY NAME
SELECT 'category_count' AS table_name, country, category, num_categories AS n
FROM category_counts
UNION ALL BY NAME
SELECT 'tag_count' AS table_name, country, upload_year, tag AS label, count(*) AS n
FROM mentions
GROUP BY ALL
