WITH entries AS (
    SELECT 'engagement' AS search_table, country, rank, title AS label, shown_rate AS metric FROM title_ranking
    UNION ALL
    SELECT 'categories', country, rank, category, num_categories FROM category_ranking
    UNION ALL
    SELECT 'tags', country, rank, tag, num_tags FROM tag_ranking
),
asked AS (
    SELECT *, lower(regexp_replace(search_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS wanted FROM search_requests
)
SELECT request_id, rank, label, metric
FROM asked JOIN entries USING (search_table, country)
WHERE wanted <> '' AND CASE search_table
    WHEN 'engagement' THEN contains(
        regexp_replace(lower(coalesce(label, '')), '[^a-z0-9]', '', 'g'), regexp_replace(wanted, '[^a-z0-9]', '', 'g')
    )
    ELSE contains(lower(label), wanted)
END
