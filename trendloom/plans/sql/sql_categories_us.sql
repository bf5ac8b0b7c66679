SELECT country, category, num_categories
FROM category_ranking
WHERE country = 'US'
ORDER BY rank
