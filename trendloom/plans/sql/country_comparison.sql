WITH leaders AS (
    SELECT country, category AS top_category, count(*) AS leader_rows
    FROM snapshots
    WHERE category IS NOT NULL
    GROUP BY country, category
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, category) = 1
)
SELECT country, count(*) AS row_count, count(DISTINCT video_id) AS videos, count(DISTINCT channel_title) AS channels,
       count(DISTINCT trending_day) AS active_days, min(trending_day) AS first_day, max(trending_day) AS last_day,
       avg(rate) AS engagement_rate, max(top_category) AS top_category, max(leader_rows) / count(*) AS top_category_share
FROM snapshots LEFT JOIN leaders USING (country)
GROUP BY country
