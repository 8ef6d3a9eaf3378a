-- Stored profiles whose freshest usable capture is older than 30 days before 2026-01-01, or absent.
WITH p AS (
    SELECT 'insta_user_data' AS table_name, 'instagram_profile' AS kind, lower(regexp_replace(username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS key, user_id AS profile_key FROM insta_user_data
    UNION ALL SELECT 'tiktok_user_data', 'tiktok_profile', lower(regexp_replace(username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), username FROM tiktok_user_data
    UNION ALL SELECT 'youtube_user_data', 'youtube_channel', lower(regexp_replace(username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), channel_id FROM youtube_user_data
    UNION ALL SELECT 'influencer_x', 'x_tweets', id, id FROM influencer_x
),
f AS (
    SELECT kind, key, max(fetched_at) AS last_fetched FROM captures
    WHERE http_status = 200 AND body IS NOT NULL GROUP BY kind, key
)
SELECT p.table_name, p.profile_key, f.last_fetched
FROM p LEFT JOIN f ON p.kind = f.kind AND p.key = f.key
WHERE f.last_fetched IS NULL OR f.last_fetched < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAY
