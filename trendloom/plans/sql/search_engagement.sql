SELECT rank, title, shown_rate AS engagement_rate
FROM title_ranking
WHERE country = 'US' AND contains(regexp_replace(lower(title), '[^a-z0-9]', '', 'g'), 'livesession')
