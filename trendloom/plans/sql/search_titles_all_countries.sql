SELECT country, rank, title, shown_rate AS engagement_rate
FROM title_ranking
WHERE contains(regexp_replace(lower(title), '[^\pL\pM\pN]', '', 'g'), 'концерт')
