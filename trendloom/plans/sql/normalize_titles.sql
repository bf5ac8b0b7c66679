SELECT title, coalesce(regexp_replace(lower(title), '[^a-z0-9]', '', 'g'), '') AS search_key, count(*) AS row_count
FROM trending_videos
GROUP BY title
