WITH weekly AS (
    SELECT country, date_trunc('week', trending_day)::DATE AS week_start, tag, count(DISTINCT video_id) AS videos
    FROM mentions
    WHERE video_id IS NOT NULL AND trending_day IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, coalesce(p.videos, 0) AS previous_videos, w.videos - previous_videos AS gain
FROM weekly AS w
LEFT JOIN weekly AS p ON p.country = w.country AND p.tag = w.tag AND p.week_start = w.week_start - 7
WHERE w.videos >= 3 AND w.videos >= 2 * previous_videos
