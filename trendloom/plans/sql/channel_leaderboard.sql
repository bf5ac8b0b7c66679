WITH peaks AS (
    SELECT channel_title, video_id, max(views) AS views FROM snapshots WHERE video_id IS NOT NULL GROUP BY ALL
),
channels AS (
    SELECT channel_title, count(*) AS row_count, count(DISTINCT video_id) AS videos,
           count(DISTINCT country) AS countries, coalesce(max(total), 0) AS total_views, avg(rate) AS engagement_rate
    FROM snapshots LEFT JOIN (SELECT channel_title, sum(views) AS total FROM peaks GROUP BY ALL) USING (channel_title)
    WHERE channel_title IS NOT NULL
    GROUP BY channel_title
)
SELECT channel_title, row_number() OVER (ORDER BY total_views DESC, channel_title) AS rank, * EXCLUDE (channel_title)
FROM channels
