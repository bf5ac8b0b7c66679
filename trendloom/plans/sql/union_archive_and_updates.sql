SELECT origin, update_id, fetched_at, received_at, country, video_id, trending_date, title, channel_title,
       category_id, publish_time, tags, views, likes, dislikes, comment_count, description
FROM (
    SELECT 'archive' AS origin, * FROM trending_videos
    UNION ALL BY NAME
    SELECT 'feed' AS origin, * FROM feed
)
