WITH scripts AS (
    SELECT country, tag, regexp_extract(tag, '\pL') AS letter,
           CASE
               WHEN letter = '' THEN 'no_letter'
               WHEN regexp_matches(letter, '\p{Latin}') THEN 'latin'
               WHEN regexp_matches(letter, '\p{Cyrillic}') THEN 'cyrillic'
               WHEN regexp_matches(letter, '\p{Hangul}') THEN 'hangul'
               WHEN regexp_matches(letter, '\p{Devanagari}') THEN 'devanagari'
               WHEN regexp_matches(letter, '[\p{Hiragana}\p{Katakana}\p{Han}]') THEN 'japanese'
               ELSE 'other'
           END AS script
    FROM mentions
)
SELECT country, script, count(*) AS mentions, count(DISTINCT tag) AS distinct_tags,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM scripts
GROUP BY country, script
