SELECT country, trending_year, upload_year, category, title, count(*) AS video_count, avg(rate) AS engagement_rate
FROM (
    SELECT * FROM snapshots ANTI JOIN newest_readings USING (country, video_id, trending_day)
    UNION ALL BY NAME
    SELECT * FROM newest_readings
)
GROUP BY ALL
