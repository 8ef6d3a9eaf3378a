-- Status of the latest capture (any status) of each instagram_profile key.
WITH c AS (
    SELECT DISTINCT * FROM captures WHERE kind = 'instagram_profile'
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, capture_id DESC) AS rn
    FROM c
),
j AS (
    SELECT key, capture_id, http_status, body,
           coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS is_object
    FROM latest WHERE rn = 1
)
SELECT key, capture_id,
       CASE
           WHEN http_status IS DISTINCT FROM 200 OR body IS NULL OR NOT is_object THEN 'NETWORK_FAIL'
           WHEN json_type(body, '$.error') = 'OBJECT' AND (
                coalesce(json_type(body, '$.error.code') IN ('BIGINT', 'UBIGINT')
                         AND json_extract(body, '$.error.code')::BIGINT IN (4, 17, 613), false)
                OR coalesce(contains(lower(json_extract_string(body, '$.error.message')), 'rate limit'), false)
                OR coalesce(contains(lower(json_extract_string(body, '$.error.message')), 'too many'), false))
               THEN 'RATE_LIMIT'
           WHEN json_type(body, '$.error') = 'OBJECT' THEN 'API_ERROR'
           WHEN coalesce(json_type(body, '$.business_discovery') <> 'OBJECT', true) THEN 'NOT_BUSINESS'
           ELSE 'OK'
       END AS status
FROM j
