WITH seen AS (SELECT DISTINCT country, video_id FROM trending_videos WHERE video_id IS NOT NULL),
vectors AS (
    SELECT country, tag, count(DISTINCT video_id) AS videos FROM mentions WHERE video_id IS NOT NULL GROUP BY ALL
),
sizes AS (
    SELECT * FROM (SELECT country, count(*) AS videos FROM seen GROUP BY ALL)
    LEFT JOIN (SELECT country, sqrt(sum(videos * videos)) AS norm FROM vectors GROUP BY ALL) USING (country)
),
common AS (
    SELECT x.country AS country_a, y.country AS country_b, count(*) AS videos
    FROM seen AS x JOIN seen AS y USING (video_id)
    GROUP BY ALL
),
products AS (
    SELECT x.country AS country_a, y.country AS country_b, sum(x.videos * y.videos) AS product
    FROM vectors AS x JOIN vectors AS y USING (tag)
    GROUP BY ALL
)
SELECT a.country AS country_a, b.country AS country_b, coalesce(c.videos, 0) AS shared_videos,
       shared_videos / (a.videos + b.videos - shared_videos) AS jaccard,
       coalesce(p.product, 0) / (a.norm * b.norm) AS tag_cosine
FROM sizes AS a
JOIN sizes AS b ON a.country < b.country
LEFT JOIN common AS c ON c.country_a = a.country AND c.country_b = b.country
LEFT JOIN products AS p ON p.country_a = a.country AND p.country_b = b.country
