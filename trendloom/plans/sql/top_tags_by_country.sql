SELECT country, rank::INT AS rank, tag, upload_year, num_tags
FROM tag_ranking
WHERE rank <= 5
