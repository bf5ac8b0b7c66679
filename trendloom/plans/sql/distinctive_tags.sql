WITH counts AS (
    SELECT country, tag, count(DISTINCT video_id) AS videos FROM mentions WHERE video_id IS NOT NULL GROUP BY ALL
),
lifts AS (
    SELECT *, (sum(videos) OVER (PARTITION BY tag))::BIGINT AS all_videos,
           (videos / sum(videos) OVER (PARTITION BY country))
               / (sum(videos) OVER (PARTITION BY tag) / sum(videos) OVER ()) AS lift
    FROM counts
)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY videos / all_videos DESC, videos DESC, tag))::INT AS rank,
       tag, videos, all_videos, lift
FROM lifts
WHERE videos >= 5
QUALIFY rank <= 15
