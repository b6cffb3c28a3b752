-- Data lines of the greatest run id, channel id stripped.
SELECT run_id, line_no, urls, flag, path, name, type,
       regexp_replace(ch_id, '\A[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS ch_id
FROM manifest_lines
WHERE run_id = (SELECT max(run_id) FROM manifest_lines) AND (urls IS NULL OR urls <> '+++')
