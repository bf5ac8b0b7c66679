WITH daily AS (
    SELECT video_id, trending_day, min(title) AS title FROM listings WHERE title IS NOT NULL GROUP BY ALL
),
starts AS (
    SELECT *, row_number() OVER video AS day_number, count(*) OVER (PARTITION BY video_id) AS all_days
    FROM daily
    WINDOW video AS (PARTITION BY video_id ORDER BY trending_day)
    QUALIFY title IS DISTINCT FROM lag(title) OVER video
)
SELECT video_id, (row_number() OVER video)::INT AS version, title, trending_day AS valid_from,
       lead(trending_day) OVER video AS valid_to,
       coalesce(lead(day_number) OVER video, all_days + 1) - day_number AS days_seen
FROM starts
WINDOW video AS (PARTITION BY video_id ORDER BY trending_day)
