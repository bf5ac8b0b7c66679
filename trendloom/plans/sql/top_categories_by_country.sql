SELECT country, rank::INT AS rank, category, num_categories
FROM category_ranking
WHERE rank <= 5
