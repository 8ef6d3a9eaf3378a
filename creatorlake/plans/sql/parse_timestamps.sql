-- Post times of latest OK Instagram responses and latest usable playlists, parsed to UTC.
WITH ig_pages AS (
    SELECT key, body FROM (
        SELECT DISTINCT capture_id, key, fetched_at, body,
               row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, capture_id DESC) AS rn
        FROM (SELECT DISTINCT capture_id, key, fetched_at, body FROM captures
              WHERE kind = 'instagram_profile' AND http_status = 200 AND body IS NOT NULL)
    ) WHERE rn = 1
),
ig AS (
    SELECT key, body, unnest(range(coalesce(json_array_length(body, '$.business_discovery.media.data'), 0)::BIGINT)) AS pos
    FROM ig_pages WHERE json_valid(body) AND json_type(body) = 'OBJECT'
      AND coalesce(json_type(body, '$.error') <> 'OBJECT', true)
      AND json_type(body, '$.business_discovery') = 'OBJECT' AND json_type(body, '$.business_discovery.media.data') = 'ARRAY'
),
yt_pages AS (
    SELECT key, body FROM (
        SELECT DISTINCT capture_id, key, fetched_at, body,
               row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, capture_id DESC) AS rn
        FROM (SELECT DISTINCT capture_id, key, fetched_at, body FROM captures
              WHERE kind = 'youtube_playlist' AND http_status = 200 AND body IS NOT NULL)
    ) WHERE rn = 1
),
yt AS (
    SELECT key, body, unnest(range(coalesce(json_array_length(body, '$.items'), 0)::BIGINT)) AS pos
    FROM yt_pages WHERE json_valid(body) AND json_type(body, '$.items') = 'ARRAY'
),
items AS (
    SELECT 'instagram' AS platform, key, pos::INT AS pos,
           json_extract_string(json_extract(body, '$.business_discovery.media.data[' || pos || ']'), '$.id') AS item_id,
           json_extract_string(json_extract(body, '$.business_discovery.media.data[' || pos || ']'), '$.timestamp') AS raw
    FROM ig
    UNION ALL
    SELECT 'youtube', key, pos::INT,
           json_extract_string(json_extract(body, '$.items[' || pos || ']'), '$.contentDetails.videoId'),
           json_extract_string(json_extract(body, '$.items[' || pos || ']'), '$.contentDetails.videoPublishedAt')
    FROM yt
),
parsed AS (
    SELECT *, CASE WHEN platform = 'instagram' THEN CASE WHEN regexp_matches(raw, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|([+-])(\d{2}):?(\d{2}))$') THEN TRY_CAST(regexp_replace(raw, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|([+-])(\d{2}):?(\d{2}))$', '\1 \2') AS TIMESTAMP) - (CASE WHEN regexp_extract(raw, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|([+-])(\d{2}):?(\d{2}))$', 5) = '-' THEN -1 ELSE 1 END) * (coalesce(TRY_CAST(regexp_extract(raw, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|([+-])(\d{2}):?(\d{2}))$', 6) AS INT), 0) * INTERVAL 1 HOUR + coalesce(TRY_CAST(regexp_extract(raw, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|([+-])(\d{2}):?(\d{2}))$', 7) AS INT), 0) * INTERVAL 1 MINUTE) END ELSE CASE WHEN regexp_matches(raw, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})Z$') THEN TRY_CAST(regexp_replace(raw, '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})Z$', '\1 \2') AS TIMESTAMP) END END AS parsed FROM items
)
SELECT platform, key, pos, raw, parsed FROM parsed
