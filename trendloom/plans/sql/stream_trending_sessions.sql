WITH gaps AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY country, video_id ORDER BY fetched_at) + INTERVAL 36 HOURS
               AS after_gap
    FROM readings
    WHERE video_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY country, video_id ORDER BY fetched_at) AS spell FROM gaps
)
SELECT country, video_id, min(fetched_at) AS session_start, max(fetched_at) AS session_end,
       count(DISTINCT update_id) AS readings, max(views) AS peak_views
FROM numbered
GROUP BY country, video_id, spell
