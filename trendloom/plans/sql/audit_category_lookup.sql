SELECT country, category_id, coalesce(listed.entries, 0) AS entries, coalesce(used.row_count, 0) AS row_count,
       CASE
           WHEN listed.entries IS NULL THEN 'unlisted'
           WHEN listed.entries > 1 THEN 'repeated'
           WHEN category IS NULL THEN 'untitled'
           WHEN used.row_count IS NULL THEN 'unused'
           ELSE 'ok'
       END AS status
FROM category_names AS listed
FULL JOIN (
    SELECT country, category_id, count(*) AS row_count FROM trending_videos WHERE category_id IS NOT NULL GROUP BY ALL
) AS used USING (country, category_id)
