SELECT country, category_id, category
FROM category_names
