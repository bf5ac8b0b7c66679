-- The terms that the other statements build on: category names, typed rows, tags and the serving tables.
-- Each statement is appended to these common table expressions. The dialect is DuckDB's; times are UTC.
category_items AS (
    SELECT country, position, item ->> '$.id' AS category_id, item ->> '$.snippet.title' AS category
    FROM (
        SELECT country, unnest(items) AS item, generate_subscripts(items, 1) AS position
        FROM (
            SELECT left(file_name, 2) AS country,
                   CASE WHEN json_valid(file_text) THEN json_extract(file_text, '$.items[*]') END AS items
            FROM category_files
            WHERE substr(file_name, 3) = '_category_id.json'
        )
    )
),
category_names AS (
    SELECT country, category_id, first(category ORDER BY position) AS category, count(*) AS entries
    FROM category_items
    WHERE category_id IS NOT NULL
    GROUP BY ALL
),
file_lines AS (
    SELECT file_path, left(regexp_replace(file_path, '.*/', ''), 2) AS country,
           list_transform(
               regexp_extract_all(replace(file_text, chr(13) || chr(10), chr(10)), '(?:"[^"]*"|[^"\n])+'),
               lambda line: list_transform(
                   regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
                   lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               )
           ) AS lines
    FROM video_files
    WHERE file_path LIKE '%videos.csv'
),
file_records AS (
    SELECT file_path, country,
           nullif(fields[list_position(header, 'video_id')], '') AS video_id,
           nullif(fields[list_position(header, 'trending_date')], '') AS trending_date,
           nullif(fields[list_position(header, 'title')], '') AS title,
           nullif(fields[list_position(header, 'channel_title')], '') AS channel_title,
           nullif(fields[list_position(header, 'category_id')], '') AS category_id,
           nullif(fields[list_position(header, 'publish_time')], '') AS publish_time,
           nullif(fields[list_position(header, 'tags')], '') AS tags,
           nullif(fields[list_position(header, 'views')], '') AS views,
           nullif(fields[list_position(header, 'likes')], '') AS likes,
           nullif(fields[list_position(header, 'dislikes')], '') AS dislikes,
           nullif(fields[list_position(header, 'comment_count')], '') AS comment_count,
           nullif(fields[list_position(header, 'description')], '') AS description
    FROM (SELECT file_path, country, lines[1] AS header, unnest(lines[2:]) AS fields FROM file_lines)
),
feed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at, make_timestamp(epoch_us(received_at)) AS received_at)
    FROM video_updates
),
snapshots AS (${typed_archive}),
readings AS (${typed_feed}),
delivered AS (${typed_files}),
mentions AS (SELECT *, unnest(clean_tags) AS tag FROM snapshots),
tag_sets AS (SELECT DISTINCT video_id, tag FROM mentions WHERE video_id IS NOT NULL),
tag_totals AS (SELECT tag, count(*) AS videos FROM tag_sets GROUP BY tag),
tag_links AS (
    SELECT x.tag AS a, y.tag AS b, count(*) AS weight
    FROM tag_sets AS x JOIN tag_sets AS y ON x.video_id = y.video_id AND x.tag <> y.tag
    GROUP BY ALL
),
listings AS (SELECT * FROM snapshots WHERE video_id IS NOT NULL AND trending_day IS NOT NULL),
daily_views AS (SELECT country, video_id, trending_day, max(views) AS views FROM listings GROUP BY ALL),
newest_readings AS (
    SELECT * FROM readings
    WHERE video_id IS NOT NULL AND trending_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, video_id, trending_day ORDER BY fetched_at DESC, update_id DESC) = 1
),
title_groups AS (${archive_title_groups}),
delivered_title_groups AS (${delivered_title_groups}),
category_counts AS (SELECT country, category, count(*) AS num_categories FROM title_groups GROUP BY ALL),
raw_tag_counts AS (
    SELECT country, upload_year, tag, count(*) AS num_tags
    FROM (SELECT country, upload_year, unnest(raw_tags) AS tag FROM snapshots)
    GROUP BY ALL
),
folded_tag_counts AS (
    SELECT country, upload_year, tag, count(*) AS num_tags
    FROM (SELECT country, upload_year, unnest(folded_tags) AS tag FROM snapshots)
    GROUP BY ALL
),
title_ranking AS (
    SELECT *, round(engagement_rate::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS shown_rate,
           row_number() OVER (
               PARTITION BY country
               ORDER BY round(engagement_rate, 10) DESC, title, category, trending_year, upload_year
           ) AS rank
    FROM title_groups
),
category_ranking AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY num_categories DESC, category) AS rank
    FROM category_counts
),
tag_ranking AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY num_tags DESC, tag, upload_year) AS rank
    FROM raw_tag_counts
)
