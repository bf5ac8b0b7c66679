SELECT *, videos / sum(videos) OVER (PARTITION BY country, trending_day) AS share,
       sum(videos) OVER (
           PARTITION BY country, category ORDER BY trending_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
       ) / 7 AS avg_7d
FROM (SELECT country, category, trending_day, count(DISTINCT video_id) AS videos FROM listings GROUP BY ALL)
