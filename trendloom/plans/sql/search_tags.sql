SELECT rank, tag, upload_year, num_tags
FROM tag_ranking
WHERE country = 'US' AND (contains(lower(tag), 'funny') OR contains(lower(tag), 'comedy'))
