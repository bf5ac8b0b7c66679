SELECT country, rank::INT AS rank, title, shown_rate AS engagement_rate
FROM title_ranking
WHERE rank <= 5
