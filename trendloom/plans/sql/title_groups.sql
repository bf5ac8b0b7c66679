-- Typed rows summed up per country, years, category and title.
SELECT * EXCLUDE (avg_views, avg_likes, avg_comments),
       CASE WHEN COLUMNS('^avg_') IS NOT NULL THEN least(greatest(round(COLUMNS('^avg_')), -2147483648), 2147483647)::INT END
FROM (
    SELECT country, trending_year, upload_year, category, title,
           count(*) AS video_count,
           avg(views::FLOAT::DOUBLE) AS avg_views,
           avg(likes::FLOAT::DOUBLE) AS avg_likes,
           avg(comment_count::FLOAT::DOUBLE) AS avg_comments,
           avg(rate) AS engagement_rate,
           avg(views) AS mean_views,
           avg(likes) AS mean_likes,
           avg(comment_count) AS mean_comments,
           avg(likes + comment_count) AS mean_reactions,
           max(trending_day) AS last_day
    FROM ${source}
    GROUP BY ALL
)
