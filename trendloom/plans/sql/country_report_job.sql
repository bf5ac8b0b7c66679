SELECT 'engagement' AS report,
       (row_number() OVER (ORDER BY round(engagement_rate, 10) DESC, title, category, trending_year, upload_year))::INT AS rank,
       title AS label, category, upload_year,
       avg_likes AS likes, avg_comments AS comments, avg_views AS views, engagement_rate
FROM delivered_title_groups
WHERE country = 'US'
QUALIFY rank <= 20
UNION ALL BY NAME
SELECT 'tags' AS report, (row_number() OVER (ORDER BY count(*) DESC, label, upload_year))::INT AS rank,
       label, upload_year, count(*) AS num_tags
FROM (SELECT upload_year, unnest(folded_tags) AS label FROM delivered WHERE country = 'US')
GROUP BY label, upload_year
QUALIFY rank <= 20
