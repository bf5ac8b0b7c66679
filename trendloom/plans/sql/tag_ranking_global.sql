SELECT row_number() OVER (ORDER BY num_tags DESC, tag, country, upload_year) AS rank, country, upload_year, tag, num_tags
FROM folded_tag_counts
