WITH sets AS (SELECT *, count(*) OVER (PARTITION BY video_id) AS size FROM tag_sets QUALIFY size >= 5)
SELECT x.video_id AS video_a, y.video_id AS video_b, count(*)::INT AS shared_tags,
       count(*) / (x.size + y.size - count(*)) AS jaccard
FROM sets AS x JOIN sets AS y ON x.tag = y.tag AND x.video_id < y.video_id
GROUP BY x.video_id, y.video_id, x.size, y.size
HAVING 10 * count(*) >= 7 * (x.size + y.size - count(*))
