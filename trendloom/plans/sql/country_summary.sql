SELECT country, display_name, lat, lon, top_titles, top_categories, top_tags
FROM countries
JOIN (
    SELECT country, list({title: title, engagement_rate: shown_rate} ORDER BY rank) AS top_titles
    FROM title_ranking WHERE rank <= 5 GROUP BY country
) USING (country)
JOIN (
    SELECT country, list({category: category, num_categories: num_categories} ORDER BY rank) AS top_categories
    FROM category_ranking WHERE rank <= 5 GROUP BY country
) USING (country)
JOIN (
    SELECT country, list({tag: tag, num_tags: num_tags} ORDER BY rank) AS top_tags
    FROM tag_ranking WHERE rank <= 5 GROUP BY country
) USING (country)
