WITH RECURSIVE links AS (SELECT a, b, weight / sum(weight) OVER (PARTITION BY a) AS share FROM tag_links WHERE weight >= 5),
nodes AS (SELECT a AS tag, count(*) AS degree, count(*) OVER () AS n FROM links GROUP BY a),
scores AS (
    SELECT 0 AS step, tag, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, b, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN links ON a = tag
    WHERE step < 20
    GROUP BY step, b, n
)
SELECT tag, degree, score
FROM nodes JOIN scores USING (tag)
WHERE step = 20
