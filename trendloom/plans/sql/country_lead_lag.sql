WITH arrivals AS (SELECT country, video_id, min(trending_day) AS arrival FROM listings GROUP BY ALL)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_videos,
       count(*) FILTER (a.arrival < b.arrival) AS a_first,
       count(*) FILTER (a.arrival > b.arrival) AS b_first,
       count(*) FILTER (a.arrival = b.arrival) AS same_day,
       quantile_cont(b.arrival - a.arrival, 0.5) AS median_lag_days
FROM arrivals AS a JOIN arrivals AS b ON a.video_id = b.video_id AND a.country < b.country
GROUP BY ALL
