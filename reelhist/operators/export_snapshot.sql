-- One row per (run, channel, video): the lowest line, then lowest sheet row.
WITH lines AS (
  SELECT run_id, line_no, path, regexp_replace(ch_id, '\A[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS ch
  FROM manifest_lines
  WHERE (urls IS NULL OR urls <> '+++') AND flag = 'OK'),
cand AS (
  SELECT l.run_id, l.ch AS yt_channel_id,
         regexp_replace(replace(r.url, 'https://www.tube.example/watch?v=', ''), '\A[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS yt_reel_id,
         CAST(f.modified AS DATE) AS data_date, l.line_no, r.sheet_row, r.path, r.url, r.views,
         r.likes, r.comments, r.er, r.text, r.date
  FROM export_rows r JOIN lines l ON r.path = l.path JOIN export_files f ON r.path = f.path
  WHERE l.ch IS NOT NULL AND l.ch <> ''),
valid AS (SELECT * FROM cand WHERE yt_reel_id IS NOT NULL AND yt_reel_id <> ''),
snap AS (
  SELECT run_id, yt_channel_id, yt_reel_id, data_date, line_no, sheet_row, url, views, likes,
         comments, er, text, date
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, yt_channel_id, yt_reel_id
                                     ORDER BY line_no, sheet_row) AS rn FROM valid)
  WHERE rn = 1)
SELECT * FROM snap
