SELECT (row_number() OVER (ORDER BY num_tags DESC, tag, upload_year))::INT AS rank, tag, upload_year, num_tags
FROM folded_tag_counts
WHERE country = 'US'
QUALIFY rank <= 20
