-- First CSV field of each non-empty handle line, unquoted and stripped.
SELECT line_no,
       regexp_replace(CASE WHEN starts_with(line, '"')
                THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"?([^,]*)', 1), '""', '"')
                     || regexp_extract(line, '^"((?:[^"]|"")*)"?([^,]*)', 2)
                ELSE split_part(line, ',', 1) END, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS handle
FROM handle_csv
WHERE line <> ''
