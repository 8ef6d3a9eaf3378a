-- Normalised Instagram handles held by two or more registry rows, with link variants.
WITH n AS (
    SELECT id,
           nullif(lower(regexp_replace(instagram_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS ig,
           nullif(lower(regexp_replace(youtube_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS yt,
           nullif(lower(regexp_replace(tiktok_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS tt,
           nullif(regexp_replace(lower(regexp_replace(x_username, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '^@+', ''), '') AS xx
    FROM username_search
)
SELECT ig AS instagram_handle, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id,
       count(DISTINCT yt) AS youtube_variants, count(DISTINCT tt) AS tiktok_variants, count(DISTINCT xx) AS x_variants
FROM n WHERE ig IS NOT NULL
GROUP BY ig HAVING count(*) >= 2
