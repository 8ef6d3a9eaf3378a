-- First ten playlist items, strictly timed, at or after 2026-01-01 minus 180 days.
WITH c AS (
    SELECT DISTINCT capture_id, key, fetched_at, body FROM captures
    WHERE kind = 'youtube_playlist' AND http_status = 200 AND body IS NOT NULL
),
l AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, capture_id DESC) AS rn FROM c
),
i AS (
    SELECT key, body, unnest(range(least(coalesce(json_array_length(body, '$.items'), 0), 10)::BIGINT)) AS pos
    FROM l WHERE rn = 1 AND json_valid(body) AND json_type(body, '$.items') = 'ARRAY'
),
v AS (
    SELECT key, pos, json_extract(body, '$.items[' || pos || ']') AS v FROM i
),
t AS (
    SELECT key, pos, v, CASE WHEN regexp_matches(json_extract_string(v, '$.contentDetails.videoPublishedAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})Z$') THEN TRY_CAST(regexp_replace(json_extract_string(v, '$.contentDetails.videoPublishedAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})Z$', '\1 \2') AS TIMESTAMP) END AS published FROM v
)
SELECT key, pos::INT AS pos,
       json_extract_string(v, '$.contentDetails.videoId') AS video_id,
       substring(regexp_replace(regexp_replace(coalesce(json_extract_string(v, '$.snippet.title'), ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), 1, 65535) AS video_title,
       substring(regexp_replace(regexp_replace(coalesce(json_extract_string(v, '$.snippet.description'), ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), 1, 65535) AS video_description,
       published AS video_published_at,
       'https://www.youtube.com/watch?v=' || json_extract_string(v, '$.contentDetails.videoId') AS video_url
FROM t
WHERE published >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 180 DAY
