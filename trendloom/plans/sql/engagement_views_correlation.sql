SELECT country, count(*) AS rated_rows,
       CASE WHEN min(views) < max(views) AND min(rate) < max(rate) THEN corr(views, rate) END AS pearson,
       CASE WHEN min(views) < max(views) AND min(rate) < max(rate) THEN corr(views_rank, rate_rank) END AS spearman
FROM (
    SELECT country, views, rate,
           rank() OVER (PARTITION BY country ORDER BY views)
               + (count(*) OVER (PARTITION BY country, views) - 1) / 2 AS views_rank,
           rank() OVER (PARTITION BY country ORDER BY rate)
               + (count(*) OVER (PARTITION BY country, rate) - 1) / 2 AS rate_rank
    FROM snapshots
    WHERE rate IS NOT NULL
)
GROUP BY country
