-- Captions without 'http…' and 'www…' runs.
SELECT post_id, regexp_replace(post_caption, '(http|www)[^\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g') AS caption
FROM insta_post_data
