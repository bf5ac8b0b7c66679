WITH RECURSIVE uses AS (SELECT DISTINCT video_id, channel_title, title FROM trending_videos WHERE video_id IS NOT NULL),
links AS (
    SELECT DISTINCT x.video_id AS a, y.video_id AS b
    FROM uses AS x JOIN uses AS y USING (channel_title, title)
    WHERE trim(title, ' ') <> ''
),
reach (video_id, other) AS (
    SELECT video_id, video_id FROM uses
    UNION
    SELECT video_id, b FROM reach JOIN links ON a = other
)
SELECT video_id, min(other) AS group_id, count(*) AS group_size
FROM reach
GROUP BY video_id
