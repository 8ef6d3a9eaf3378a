-- Per kind: rows, distinct captures, usable, failed, no response, repeated rows, late arrivals.
WITH d AS (
    SELECT DISTINCT capture_id, kind, fetched_at, http_status, body IS NOT NULL AS has_body FROM captures
),
late AS (
    SELECT capture_id,
           coalesce(max(fetched_at) OVER (ORDER BY capture_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    > fetched_at, false) AS is_late
    FROM d
),
r AS (SELECT kind, count(*) AS n_rows FROM captures GROUP BY kind)
SELECT d.kind,
       r.n_rows AS rows,
       count(*) AS captures,
       count(*) FILTER (WHERE http_status = 200 AND has_body) AS usable,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS failed,
       count(*) FILTER (WHERE http_status IS NULL) AS no_response,
       r.n_rows - count(*) AS repeated,
       count(*) FILTER (WHERE is_late) AS late
FROM d JOIN late USING (capture_id) JOIN r USING (kind)
GROUP BY d.kind, r.n_rows
