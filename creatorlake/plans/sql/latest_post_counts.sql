-- Per post: counts from the latest observation and the number of captures showing it.
WITH obs AS (
    SELECT DISTINCT capture_id, fetched_at, body FROM captures
    WHERE kind = 'instagram_profile' AND http_status = 200 AND body IS NOT NULL
),
ok AS (SELECT * FROM obs WHERE json_valid(body) AND json_type(body) = 'OBJECT'
      AND coalesce(json_type(body, '$.error') <> 'OBJECT', true)
      AND json_type(body, '$.business_discovery') = 'OBJECT'),
i AS (
    SELECT capture_id, fetched_at, body,
           unnest(range(coalesce(json_array_length(body, '$.business_discovery.media.data'), 0)::BIGINT)) AS pos
    FROM ok WHERE json_type(body, '$.business_discovery.media.data') = 'ARRAY'
),
m AS (
    SELECT capture_id, fetched_at, pos,
           json_extract_string(body, '$.business_discovery.id') AS user_id,
           json_extract(body, '$.business_discovery.media.data[' || pos || ']') AS m
    FROM i
),
items AS (
    SELECT capture_id, fetched_at, pos, user_id, json_extract_string(m, '$.id') AS post_id,
           CASE WHEN json_type(m, '$.like_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(m, '$.like_count')::BIGINT END AS like_count, CASE WHEN json_type(m, '$.comments_count') IN ('BIGINT', 'UBIGINT') THEN json_extract(m, '$.comments_count')::BIGINT END AS comments_count
    FROM m WHERE json_extract_string(m, '$.id') IS NOT NULL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, capture_id DESC, pos DESC) AS rn,
           count(DISTINCT capture_id) OVER (PARTITION BY post_id) AS n_observations
    FROM items
)
SELECT post_id, user_id, capture_id, fetched_at, like_count, comments_count, n_observations
FROM ranked WHERE rn = 1
