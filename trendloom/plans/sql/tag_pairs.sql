SELECT a AS tag_a, b AS tag_b, weight AS videos, x.videos AS videos_a, y.videos AS videos_b,
       weight * (SELECT count(DISTINCT video_id) FROM tag_sets) / (x.videos * y.videos) AS lift
FROM tag_links JOIN tag_totals AS x ON x.tag = a JOIN tag_totals AS y ON y.tag = b
WHERE a < b AND weight >= 5
