SELECT country, upload_year, tag, num_tags
FROM tag_ranking
WHERE country = 'US' AND rank <= 20
