-- The rows of one raw video table with their day, upload time, numbers, rate, category and tag lists.
SELECT *,
       year(trending_day)::INT AS trending_year,
       year(upload_time)::INT AS upload_year,
       (likes + comment_count) / nullif(views, 0) AS rate,
       list_filter(pieces, lambda piece: piece NOT IN ('', 'none')) AS raw_tags,
       list_filter(list_transform(pieces, lambda piece: trim(lower(piece), ' ')), lambda t: t <> '') AS folded_tags,
       list_filter(folded_tags, lambda t: t <> 'none') AS clean_tags
FROM (
    SELECT * EXCLUDE (views, likes, comment_count, d, t),
           try_cast(
               regexp_extract(COLUMNS('^(views|likes|comment_count)$'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
               AS DOUBLE
           ),
           try_cast(concat(CASE WHEN d.y < '47' THEN '20' ELSE '19' END, d.y, '-', d.m, '-', d.d) AS DATE) AS trending_day,
           try_cast(concat(t.date, ' ', coalesce(nullif(t.clock, ''), '00:00:00')) AS TIMESTAMP) - to_minutes(
               coalesce(try_cast(t.sign || t.hours AS INT) * 60 + try_cast(t.sign || t.minutes AS INT), 0)
           ) AS upload_time,
           string_split(regexp_replace(regexp_replace(tags, '["\[\]]', '', 'g'), '[\r\n]+', ' ', 'g'), '|') AS pieces
    FROM (
        SELECT *,
               regexp_extract(trending_date, '^ *(\d\d)\.(\d\d?)\.(\d\d?)(?:\D|$)', ['y', 'd', 'm']) AS d,
               regexp_extract(
                   publish_time,
                   '^ *(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?)? *$',
                   ['date', 'clock', 'sign', 'hours', 'minutes']
               ) AS t
        FROM ${source} LEFT JOIN (SELECT country, category_id, category FROM category_names) USING (country, category_id)
    )
)
