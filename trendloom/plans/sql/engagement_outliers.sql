WITH videos AS (
    SELECT country, category, video_id, avg(rate) AS engagement_rate, max(views) AS peak_views
    FROM snapshots
    WHERE video_id IS NOT NULL AND rate IS NOT NULL
    GROUP BY ALL
),
quartiles AS (
    SELECT *, quantile_cont(engagement_rate, [0.25, 0.75]) OVER (PARTITION BY country, category) AS q FROM videos
)
SELECT country, category, video_id, engagement_rate, q[2] + 1.5 * (q[2] - q[1]) AS fence, peak_views
FROM quartiles
WHERE engagement_rate - fence > 1e-9
