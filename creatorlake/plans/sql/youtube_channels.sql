-- Channel record of each latest usable youtube_channel response; incomplete channels dropped.
WITH c AS (
    SELECT DISTINCT capture_id, key, fetched_at, body FROM captures
    WHERE kind = 'youtube_channel' AND http_status = 200 AND body IS NOT NULL
),
l AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, capture_id DESC) AS rn FROM c
),
i AS (
    SELECT key, json_extract(body, '$.items[0]') AS i FROM l WHERE rn = 1 AND json_valid(body)
),
f AS (
    SELECT key, i,
           json_extract_string(i, '$.statistics.subscriberCount') AS subs,
           json_extract_string(i, '$.statistics.viewCount') AS views,
           json_extract_string(i, '$.statistics.videoCount') AS videos
    FROM i WHERE json_type(i) = 'OBJECT'
)
SELECT key,
       json_extract_string(i, '$.id') AS channel_id,
       substring(regexp_replace(regexp_replace(coalesce(json_extract_string(i, '$.snippet.title'), ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), 1, 65535) AS channel_title,
       substring(regexp_replace(regexp_replace(coalesce(json_extract_string(i, '$.snippet.description'), ''), '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), 1, 65535) AS channel_description,
       CASE WHEN regexp_matches(json_extract_string(i, '$.snippet.publishedAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)Z$') THEN TRY_CAST(regexp_replace(json_extract_string(i, '$.snippet.publishedAt'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)Z$', '\1 \2') AS TIMESTAMP) END AS channel_created_at,
       coalesce(TRY_CAST(trim(subs) AS BIGINT), 0) AS subscriber_count,
       coalesce(TRY_CAST(trim(views) AS BIGINT), 0) AS total_view_count,
       coalesce(TRY_CAST(trim(videos) AS BIGINT), 0) AS total_video_count,
       json_extract_string(i, '$.contentDetails.relatedPlaylists.uploads') AS uploads_playlist_id,
       json_extract_string(i, '$.snippet.thumbnails.high.url') AS thumbnail_url,
       'https://www.youtube.com/@' || key AS profile_url
FROM f
WHERE json_extract_string(i, '$.id') IS NOT NULL
  AND json_type(i, '$.statistics') = 'OBJECT'
  AND json_extract_string(i, '$.snippet.thumbnails.high.url') IS NOT NULL
  AND json_extract_string(i, '$.contentDetails.relatedPlaylists.uploads') IS NOT NULL
  AND (subs IS NULL OR (regexp_matches(subs, '^[ \t\n\r]*[+-]?[0-9]+[ \t\n\r]*$') AND TRY_CAST(trim(subs) AS BIGINT) IS NOT NULL)) AND (views IS NULL OR (regexp_matches(views, '^[ \t\n\r]*[+-]?[0-9]+[ \t\n\r]*$') AND TRY_CAST(trim(views) AS BIGINT) IS NOT NULL)) AND (videos IS NULL OR (regexp_matches(videos, '^[ \t\n\r]*[+-]?[0-9]+[ \t\n\r]*$') AND TRY_CAST(trim(videos) AS BIGINT) IS NOT NULL))
