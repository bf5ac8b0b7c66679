SELECT country, upload_year, tag, num_tags
FROM folded_tag_counts
