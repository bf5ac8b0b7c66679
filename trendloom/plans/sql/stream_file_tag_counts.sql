SELECT country, upload_year, tag, count(*) AS num_tags
FROM (SELECT country, upload_year, unnest(clean_tags) AS tag FROM delivered)
GROUP BY ALL
