-- View, like and comment counts per (stats key, video id); the last repeated item wins.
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
