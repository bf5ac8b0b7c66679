SELECT country, (row_number() OVER (PARTITION BY country ORDER BY num_tags DESC, tag))::INT AS rank, tag, num_tags
FROM (SELECT country, tag, count(*) AS num_tags FROM mentions GROUP BY ALL)
QUALIFY rank <= 5
