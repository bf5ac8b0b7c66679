SELECT country, window_day,
       (row_number() OVER (PARTITION BY country, window_day ORDER BY count(DISTINCT video_id) DESC, tag))::INT AS rank,
       tag, count(DISTINCT video_id) AS videos
FROM (SELECT country, fetched_at::DATE AS window_day, video_id, unnest(clean_tags) AS tag FROM readings)
WHERE video_id IS NOT NULL
GROUP BY country, window_day, tag
QUALIFY rank <= 5
