-- Counts per channel video from the latest usable stats capture listing it; 0 when missing.
WITH ch AS (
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
),
v AS (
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
),
pairs AS (
    SELECT ch.key, ch.channel_id, v.pos, v.video_id, v.video_published_at
    FROM ch JOIN v ON ch.uploads_playlist_id = v.key
),
stats AS (
    WITH c AS (
        SELECT DISTINCT capture_id, key, fetched_at, body FROM captures
        WHERE kind = 'youtube_stats' AND http_status = 200 AND body IS NOT NULL
    ),
    l AS (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, capture_id DESC) AS rn FROM c
    ),
    i AS (
        SELECT key, body, unnest(range(coalesce(json_array_length(body, '$.items'), 0)::BIGINT)) AS pos
        FROM l WHERE rn = 1 AND json_valid(body) AND json_type(body, '$.items') = 'ARRAY'
    ),
    t AS (
        SELECT key, pos,
               json_extract_string(json_extract(body, '$.items[' || pos || ']'), '$.id') AS video_id,
               json_extract_string(json_extract(body, '$.items[' || pos || ']'), '$.statistics.viewCount') AS v,
               json_extract_string(json_extract(body, '$.items[' || pos || ']'), '$.statistics.likeCount') AS lk,
               json_extract_string(json_extract(body, '$.items[' || pos || ']'), '$.statistics.commentCount') AS cm
        FROM i
    ),
    ok AS (
        SELECT *, row_number() OVER (PARTITION BY key, video_id ORDER BY pos DESC) AS rk FROM t
        WHERE video_id IS NOT NULL AND (v IS NULL OR (regexp_matches(v, '^[ \t\n\r]*[+-]?[0-9]+[ \t\n\r]*$') AND TRY_CAST(trim(v) AS BIGINT) IS NOT NULL)) AND (lk IS NULL OR (regexp_matches(lk, '^[ \t\n\r]*[+-]?[0-9]+[ \t\n\r]*$') AND TRY_CAST(trim(lk) AS BIGINT) IS NOT NULL)) AND (cm IS NULL OR (regexp_matches(cm, '^[ \t\n\r]*[+-]?[0-9]+[ \t\n\r]*$') AND TRY_CAST(trim(cm) AS BIGINT) IS NOT NULL))
    )
    SELECT key, video_id, coalesce(TRY_CAST(trim(v) AS BIGINT), 0) AS views, coalesce(TRY_CAST(trim(lk) AS BIGINT), 0) AS likes, coalesce(TRY_CAST(trim(cm) AS BIGINT), 0) AS comments
    FROM ok WHERE rk = 1
),
listed AS (
    SELECT key AS stats_key, unnest(string_split(key, ',')) AS video_id, fetched_at, capture_id FROM (
        SELECT key, fetched_at, capture_id,
               row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, capture_id DESC) AS rn
        FROM (SELECT DISTINCT capture_id, key, fetched_at FROM captures
              WHERE kind = 'youtube_stats' AND http_status = 200 AND body IS NOT NULL)
    ) WHERE rn = 1
),
owner AS (
    SELECT video_id, arg_max(stats_key, (fetched_at, capture_id)) AS stats_key FROM listed GROUP BY video_id
)
SELECT p.key, p.pos, p.video_id,
       coalesce(s.views, 0) AS views, coalesce(s.likes, 0) AS likes, coalesce(s.comments, 0) AS comments
FROM pairs p
LEFT JOIN owner o ON o.video_id = p.video_id
LEFT JOIN stats s ON s.key = o.stats_key AND s.video_id = p.video_id
