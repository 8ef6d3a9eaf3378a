-- Every (kind, key) the jobs need captured.
SELECT DISTINCT kind, key FROM (
    SELECT 'search_page' AS kind, k.keyword || ':' || o.off AS key
    FROM keywords k CROSS JOIN (VALUES ('0'), ('10'), ('20'), ('30')) o(off)
    UNION
    SELECT l.kind, nullif(regexp_replace(s.instagram_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS key
    FROM username_search s
    CROSS JOIN (VALUES ('youtube_lookup'), ('youtube_fallback'), ('tiktok_lookup'), ('x_lookup')) l(kind)
    UNION
    SELECT 'instagram_profile', nullif(lower(regexp_replace(instagram_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') FROM username_search
    UNION
    SELECT 'tiktok_profile', nullif(lower(regexp_replace(tiktok_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') FROM username_search
    UNION
    SELECT 'youtube_channel', nullif(lower(regexp_replace(youtube_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') FROM username_search
    UNION
    SELECT 'x_user', nullif(regexp_replace(lower(regexp_replace(x_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '^@+', ''), '') FROM username_search
) WHERE key IS NOT NULL
