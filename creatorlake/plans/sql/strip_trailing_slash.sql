-- Picture and media URLs without their trailing slashes.
SELECT 'insta_user_data' AS table_name, user_id AS row_key, profile_picture_url AS url,
       regexp_replace(profile_picture_url, '/+$', '') AS cleaned
FROM insta_user_data
UNION ALL
SELECT 'insta_post_data', post_id, post_media_url, regexp_replace(post_media_url, '/+$', '')
FROM insta_post_data
