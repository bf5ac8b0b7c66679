SELECT rank, category, num_categories
FROM category_ranking
WHERE country = 'US' AND contains(lower(category), 'show')
