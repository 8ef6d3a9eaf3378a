-- Distinct profile captures whose key is a normalised registry handle of that platform.
WITH h AS (
    SELECT DISTINCT kind, key FROM (
        SELECT 'instagram_profile' AS kind, nullif(lower(regexp_replace(instagram_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS key FROM username_search
        UNION ALL SELECT 'tiktok_profile', nullif(lower(regexp_replace(tiktok_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') FROM username_search
        UNION ALL SELECT 'youtube_channel', nullif(lower(regexp_replace(youtube_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') FROM username_search
        UNION ALL SELECT 'x_user', nullif(regexp_replace(lower(regexp_replace(x_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '^@+', ''), '') FROM username_search
    ) WHERE key IS NOT NULL
)
SELECT DISTINCT c.capture_id, c.kind, c.key, c.fetched_at
FROM captures c JOIN h ON c.kind = h.kind AND c.key = h.key
