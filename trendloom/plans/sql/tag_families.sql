WITH RECURSIVE links AS (
    SELECT a, b
    FROM tag_links JOIN tag_totals AS x ON x.tag = a JOIN tag_totals AS y ON y.tag = b
    WHERE weight >= 3 AND 10 * weight >= x.videos + y.videos - weight
),
smallest (tag, family) USING KEY (tag) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.family)
    FROM smallest AS changed JOIN links ON a = changed.tag JOIN recurring.smallest AS known ON known.tag = b
    WHERE changed.family < known.family
    GROUP BY b
)
SELECT tag, family, count(*) OVER (PARTITION BY family) AS family_size
FROM smallest
