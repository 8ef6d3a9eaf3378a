-- Rows of the stored tables that break key, required, reference or length rules.
WITH pk AS (
    SELECT 'username_search' AS t, 'id' AS c, CAST(id AS VARCHAR) AS k, count(*) OVER (PARTITION BY id) AS n FROM username_search
    UNION ALL SELECT 'insta_user_data', 'user_id', user_id, count(*) OVER (PARTITION BY user_id) FROM insta_user_data
    UNION ALL SELECT 'insta_post_data', 'post_id', post_id, count(*) OVER (PARTITION BY post_id) FROM insta_post_data
    UNION ALL SELECT 'tiktok_user_data', 'username', username, count(*) OVER (PARTITION BY username) FROM tiktok_user_data
    UNION ALL SELECT 'tiktok_post_data', 'video_id', video_id, count(*) OVER (PARTITION BY video_id) FROM tiktok_post_data
    UNION ALL SELECT 'youtube_user_data', 'channel_id', channel_id, count(*) OVER (PARTITION BY channel_id) FROM youtube_user_data
    UNION ALL SELECT 'youtube_post_data', 'video_id', video_id, count(*) OVER (PARTITION BY video_id) FROM youtube_post_data
    UNION ALL SELECT 'influencer_x', 'id', id, count(*) OVER (PARTITION BY id) FROM influencer_x
)
SELECT t AS table_name, 'pk' AS rule, c AS column_name, k AS key_value FROM pk WHERE k IS NULL OR n > 1
UNION ALL SELECT 'insta_user_data', 'not_null', 'username', user_id FROM insta_user_data WHERE username IS NULL
UNION ALL SELECT 'insta_post_data', 'not_null', 'user_id', post_id FROM insta_post_data WHERE user_id IS NULL
UNION ALL SELECT 'tiktok_post_data', 'not_null', 'username', video_id FROM tiktok_post_data WHERE username IS NULL
UNION ALL SELECT 'youtube_user_data', 'not_null', 'username', channel_id FROM youtube_user_data WHERE username IS NULL
UNION ALL SELECT 'insta_post_data', 'fk', 'user_id', post_id FROM insta_post_data p
    WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM insta_user_data u WHERE u.user_id = p.user_id)
UNION ALL SELECT 'tiktok_post_data', 'fk', 'username', video_id FROM tiktok_post_data p
    WHERE username IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tiktok_user_data u WHERE u.username = p.username)
UNION ALL SELECT 'youtube_post_data', 'fk', 'channel_id', video_id FROM youtube_post_data p
    WHERE channel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM youtube_user_data u WHERE u.channel_id = p.channel_id)
UNION ALL SELECT 'username_search', 'length', 'instagram_username', CAST(id AS VARCHAR) FROM username_search WHERE length(instagram_username) > 150
UNION ALL SELECT 'username_search', 'length', 'youtube_username', CAST(id AS VARCHAR) FROM username_search WHERE length(youtube_username) > 150
UNION ALL SELECT 'username_search', 'length', 'tiktok_username', CAST(id AS VARCHAR) FROM username_search WHERE length(tiktok_username) > 150
UNION ALL SELECT 'username_search', 'length', 'x_username', CAST(id AS VARCHAR) FROM username_search WHERE length(x_username) > 150
UNION ALL SELECT 'insta_user_data', 'length', 'username', user_id FROM insta_user_data WHERE length(username) > 100
UNION ALL SELECT 'insta_user_data', 'length', 'name', user_id FROM insta_user_data WHERE length(name) > 100
UNION ALL SELECT 'tiktok_user_data', 'length', 'username', username FROM tiktok_user_data WHERE length(username) > 100
UNION ALL SELECT 'tiktok_post_data', 'length', 'username', video_id FROM tiktok_post_data WHERE length(username) > 100
UNION ALL SELECT 'tiktok_post_data', 'length', 'video_id', video_id FROM tiktok_post_data WHERE length(video_id) > 100
UNION ALL SELECT 'youtube_user_data', 'length', 'channel_id', channel_id FROM youtube_user_data WHERE length(channel_id) > 100
UNION ALL SELECT 'youtube_user_data', 'length', 'username', channel_id FROM youtube_user_data WHERE length(username) > 100
UNION ALL SELECT 'youtube_user_data', 'length', 'uploads_playlist_id', channel_id FROM youtube_user_data WHERE length(uploads_playlist_id) > 100
UNION ALL SELECT 'youtube_post_data', 'length', 'video_id', video_id FROM youtube_post_data WHERE length(video_id) > 100
UNION ALL SELECT 'youtube_post_data', 'length', 'channel_id', video_id FROM youtube_post_data WHERE length(channel_id) > 100
UNION ALL SELECT 'influencer_x', 'length', 'id', id FROM influencer_x WHERE length(id) > 50
