SELECT file_path, country,
       list_sort(list_filter(expected, lambda name: NOT list_contains(header, name))) AS missing_columns,
       list_sort(list_distinct(list_filter(header, lambda name: NOT list_contains(expected, name)))) AS extra_columns,
       len(lines[2:]) AS record_count,
       len(list_filter(lines, lambda fields: len(fields) <> len(header))) AS ragged_records
FROM (
    SELECT *, coalesce(lines[1], []) AS header,
           ['video_id', 'trending_date', 'title', 'channel_title', 'category_id', 'publish_time',
            'tags', 'views', 'likes', 'dislikes', 'comment_count', 'description'] AS expected
    FROM file_lines
)
