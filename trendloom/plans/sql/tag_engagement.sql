SELECT country, tag, sum(len(list_filter(clean_tags, lambda other: other = tag)))::BIGINT AS mentions,
       count(*) AS row_count, count(DISTINCT video_id) AS videos, avg(rate) AS engagement_rate
FROM (SELECT country, video_id, rate, clean_tags, unnest(list_distinct(clean_tags)) AS tag FROM snapshots)
GROUP BY country, tag
