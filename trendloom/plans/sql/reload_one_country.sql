SELECT country, upload_year, tag, count(*) AS num_tags
FROM (
    SELECT country, upload_year, tag FROM mentions WHERE country <> 'US'
    UNION ALL
    SELECT country, upload_year, unnest(clean_tags) FROM delivered WHERE country = 'US'
)
GROUP BY ALL
