-- Distinct captures with HTTP 200 and a body holding a non-white-space character.
SELECT DISTINCT capture_id, kind, key, fetched_at, length(body)::BIGINT AS body_chars
FROM captures
WHERE http_status = 200 AND body IS NOT NULL AND regexp_matches(body, '[^\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
