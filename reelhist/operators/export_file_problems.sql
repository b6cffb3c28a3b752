-- OK lines whose export cannot be loaded, with the first problem that applies.
SELECT m.run_id, m.line_no, m.path,
       CASE WHEN coalesce(regexp_replace(m.ch_id, '\A[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') = '' THEN 'no channel id'
            WHEN m.path IS NULL OR m.path = 'none' THEN 'no path'
            WHEN NOT EXISTS (SELECT 1 FROM export_files f WHERE f.path = m.path) THEN 'missing file'
            WHEN NOT EXISTS (SELECT 1 FROM export_rows r WHERE r.path = m.path) THEN 'empty file'
       END AS problem
FROM manifest_lines m
WHERE (m.urls IS NULL OR m.urls <> '+++') AND m.flag = 'OK'
  AND (coalesce(regexp_replace(m.ch_id, '\A[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') = ''
       OR m.path IS NULL OR m.path = 'none'
       OR NOT EXISTS (SELECT 1 FROM export_files f WHERE f.path = m.path)
       OR NOT EXISTS (SELECT 1 FROM export_rows r WHERE r.path = m.path))
