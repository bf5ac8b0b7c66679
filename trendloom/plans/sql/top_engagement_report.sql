SELECT rank::INT AS rank, title, category, upload_year,
       avg_likes AS likes, avg_comments AS comments, avg_views AS views, engagement_rate
FROM title_ranking
WHERE country = 'US' AND rank <= 20
