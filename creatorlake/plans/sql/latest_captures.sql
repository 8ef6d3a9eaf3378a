-- Latest usable capture per (kind, key) and the number of distinct attempts.
WITH c AS (
    SELECT DISTINCT capture_id, kind, key, fetched_at, http_status, body IS NOT NULL AS has_body
    FROM captures
),
attempts AS (
    SELECT kind, key, count(DISTINCT capture_id) AS n_captures FROM c GROUP BY kind, key
),
ranked AS (
    SELECT kind, key, capture_id, fetched_at,
           row_number() OVER (PARTITION BY kind, key ORDER BY fetched_at DESC, capture_id DESC) AS rn
    FROM c
    WHERE http_status = 200 AND has_body
)
SELECT r.kind, r.key, r.capture_id, r.fetched_at, a.n_captures
FROM ranked r JOIN attempts a USING (kind, key)
WHERE r.rn = 1
