WITH chart AS (
    SELECT *, row_number() OVER (PARTITION BY country, trending_day ORDER BY views DESC, video_id) AS rank,
           min(trending_day) OVER (PARTITION BY country, video_id) AS first_day
    FROM daily_views
)
SELECT t.country, t.trending_day, t.video_id, t.rank, y.rank AS previous_rank,
       CASE
           WHEN t.trending_day = t.first_day THEN 'new'
           WHEN y.rank IS NULL THEN 'back'
           WHEN t.rank < y.rank THEN 'up'
           WHEN t.rank > y.rank THEN 'down'
           ELSE 'same'
       END AS move
FROM chart AS t
LEFT JOIN chart AS y ON y.country = t.country AND y.video_id = t.video_id AND y.trending_day = t.trending_day - 1
