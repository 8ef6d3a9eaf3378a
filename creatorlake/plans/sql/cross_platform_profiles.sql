-- Audience per registry row from the stored user tables (largest count per normalised username).
WITH ig AS (SELECT lower(regexp_replace(username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS h, max(follower_count) AS n FROM insta_user_data GROUP BY 1),
yt AS (SELECT lower(regexp_replace(username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS h, max(subscriber_count) AS n FROM youtube_user_data GROUP BY 1),
tt AS (SELECT lower(regexp_replace(username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS h, max(followers) AS n FROM tiktok_user_data GROUP BY 1),
xx AS (SELECT lower(regexp_replace(username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS h, max(followers) AS n FROM influencer_x GROUP BY 1),
r AS (
    SELECT id, instagram_username,
           nullif(lower(regexp_replace(instagram_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS h_ig,
           nullif(lower(regexp_replace(youtube_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS h_yt,
           nullif(lower(regexp_replace(tiktok_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS h_tt,
           nullif(regexp_replace(lower(regexp_replace(x_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '^@+', ''), '') AS h_x
    FROM username_search
)
SELECT r.id, r.instagram_username,
       ig.n::BIGINT AS instagram_followers, yt.n::BIGINT AS youtube_subscribers,
       tt.n::BIGINT AS tiktok_followers, xx.n::BIGINT AS x_followers,
       ((ig.n IS NOT NULL)::INT + (yt.n IS NOT NULL)::INT + (tt.n IS NOT NULL)::INT + (xx.n IS NOT NULL)::INT) AS platforms_found
FROM r
LEFT JOIN ig ON ig.h = r.h_ig
LEFT JOIN yt ON yt.h = r.h_yt
LEFT JOIN tt ON tt.h = r.h_tt
LEFT JOIN xx ON xx.h = r.h_x
