SELECT 'engagement_metrics' AS table_name, country, rank, title AS label, shown_rate AS metric
FROM title_ranking
WHERE contains(regexp_replace(lower(title), '[^a-z0-9]', '', 'g'), 'livesession')
UNION ALL
SELECT 'category_count', country, rank, category, num_categories
FROM category_ranking
WHERE regexp_matches(lower(category), 'show|song')
UNION ALL
SELECT 'tag_count', country, rank, tag, num_tags
FROM (
    SELECT country, tag, count(*) AS num_tags,
           row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, tag, upload_year) AS rank
    FROM mentions
    GROUP BY country, upload_year, tag
)
WHERE regexp_matches(lower(tag), '^funny|comedy')
