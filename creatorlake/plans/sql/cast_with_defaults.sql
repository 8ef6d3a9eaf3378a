-- The Instagram batch with null counts as 0 and a null name as ''.
WITH b AS (
    WITH c AS (
        SELECT DISTINCT capture_id, key, fetched_at, body FROM captures
        WHERE kind = 'instagram_profile' AND http_status = 200 AND body IS NOT NULL
    ),
    l AS (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, capture_id DESC) AS rn FROM c
    ),
    ok AS (
        SELECT key, body FROM l
        WHERE rn = 1 AND json_valid(body) AND json_type(body) = 'OBJECT'
          AND coalesce(json_type(body, '$.error') <> 'OBJECT', true)
          AND json_type(body, '$.business_discovery') = 'OBJECT'
    ),
    i AS (
        SELECT key, json_extract(body, '$.business_discovery') AS r,
               unnest(range(least(coalesce(json_array_length(body, '$.business_discovery.media.data'), 0), 10)::BIGINT)) AS pos
        FROM ok WHERE json_type(body, '$.business_discovery.media.data') = 'ARRAY'
    ),
    m AS (
        SELECT key, pos, r, json_extract(r, '$.media.data[' || pos || ']') AS m FROM i
    ),
    t AS (SELECT *, CASE WHEN regexp_matches(json_extract_string(m, '$.timestamp'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|([+-])(\d{2}):?(\d{2}))$') THEN TRY_CAST(regexp_replace(json_extract_string(m, '$.timestamp'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|([+-])(\d{2}):?(\d{2}))$', '\1 \2') AS TIMESTAMP) - (CASE WHEN regexp_extract(json_extract_string(m, '$.timestamp'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|([+-])(\d{2}):?(\d{2}))$', 5) = '-' THEN -1 ELSE 1 END) * (coalesce(TRY_CAST(regexp_extract(json_extract_string(m, '$.timestamp'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|([+-])(\d{2}):?(\d{2}))$', 6) AS INT), 0) * INTERVAL 1 HOUR + coalesce(TRY_CAST(regexp_extract(json_extract_string(m, '$.timestamp'), '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|([+-])(\d{2}):?(\d{2}))$', 7) AS INT), 0) * INTERVAL 1 MINUTE) END AS ts FROM m)
    SELECT key, pos::INT AS pos,
           json_extract_string(r, '$.id') AS user_id,
           json_extract_string(r, '$.username') AS username,
           json_extract_string(r, '$.name') AS name,
           json_extract_string(r, '$.biography') AS bio,
           json_extract_string(r, '$.profile_picture_url') AS profile_picture_url,
           CASE WHEN json_type(r, '$.followers_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(r, '$.followers_count')::BIGINT END AS follower_count,
           CASE WHEN json_type(r, '$.media_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(r, '$.media_count')::BIGINT END AS media_count,
           json_extract_string(m, '$.id') AS post_id,
           json_extract_string(m, '$.caption') AS post_caption,
           CASE WHEN json_type(m, '$.like_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(m, '$.like_count')::BIGINT END AS like_count,
           CASE WHEN json_type(m, '$.comments_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(m, '$.comments_count')::BIGINT END AS comments_count,
           ts AS timestamp,
           json_extract_string(m, '$.media_url') AS post_media_url,
           json_extract_string(m, '$.permalink') AS post_permalink,
           'https://www.instagram.com/' || json_extract_string(r, '$.username') || '/' AS profile_url
    FROM t
    WHERE ts >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 180 DAY
)
SELECT key, pos, coalesce(name, '') AS name, coalesce(follower_count, 0) AS follower_count,
       coalesce(media_count, 0) AS media_count, coalesce(like_count, 0) AS like_count,
       coalesce(comments_count, 0) AS comments_count, post_id
FROM b
