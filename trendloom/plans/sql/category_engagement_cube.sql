SELECT ['country_category', 'country', 'category', 'all'][grouping(country, category) + 1] AS level,
       country, category, count(*) AS row_count, count(DISTINCT video_id) AS videos, avg(rate) AS mean_rate,
       sum(likes + comment_count) FILTER (rate IS NOT NULL)
           / nullif(sum(views) FILTER (rate IS NOT NULL), 0) AS pooled_rate
FROM snapshots
GROUP BY CUBE (country, category)
