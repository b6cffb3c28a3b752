-- Metric history with each run dated by its run date, over a video x run-date grid.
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
  WHERE rn = 1),
rd AS (
  SELECT m.run_id, arg_max(CAST(f.modified AS DATE), m.line_no) AS run_date
  FROM manifest_lines m JOIN export_files f ON m.path = f.path
  WHERE (m.urls IS NULL OR m.urls <> '+++') AND m.flag = 'OK' GROUP BY m.run_id),
obs AS (
  SELECT yt_reel_id, run_date AS data_date, views, likes, comments, er
  FROM (SELECT s.*, rd.run_date, row_number() OVER (PARTITION BY s.yt_reel_id, rd.run_date
                                                    ORDER BY s.run_id DESC, s.line_no, s.sheet_row) AS rn
        FROM snap s JOIN rd USING (run_id)) WHERE rn = 1),
dates AS (SELECT DISTINCT run_date AS data_date FROM rd WHERE run_date IS NOT NULL),
grid AS (
  SELECT v.yt_reel_id, d.data_date
  FROM (SELECT yt_reel_id, min(data_date) AS first_date FROM obs GROUP BY 1) v
  JOIN dates d ON d.data_date >= v.first_date),
g AS (
  SELECT grid.yt_reel_id, grid.data_date, obs.yt_reel_id IS NOT NULL AS present,
         count(obs.yt_reel_id) OVER w AS grp, obs.views, obs.likes, obs.comments, obs.er
  FROM grid LEFT JOIN obs USING (yt_reel_id, data_date)
  WINDOW w AS (PARTITION BY grid.yt_reel_id ORDER BY grid.data_date)),
filled AS (
  SELECT yt_reel_id, data_date, present,
         first_value(views) OVER p AS views, first_value(likes) OVER p AS likes,
         first_value(comments) OVER p AS comments, first_value(er) OVER p AS er
  FROM g WINDOW p AS (PARTITION BY yt_reel_id, grp ORDER BY data_date)),
l AS (
  SELECT *, lag(views) OVER w AS pv, lag(likes) OVER w AS pl, lag(data_date) OVER w AS pd,
         max(CASE WHEN present THEN 0 ELSE 1 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gone
  FROM filled WINDOW w AS (PARTITION BY yt_reel_id ORDER BY data_date))
SELECT yt_reel_id, data_date, views, likes, comments, er,
       CAST(CASE WHEN pd IS NULL THEN likes WHEN NOT present THEN 0 ELSE likes - pl END AS BIGINT) AS likes_delta,
       CAST(CASE WHEN pd IS NULL THEN views WHEN NOT present THEN 0 ELSE views - pv END AS BIGINT) AS views_delta,
       CAST(CASE WHEN pd IS NULL THEN 0 ELSE data_date - pd END AS BIGINT) AS delta_days,
       CAST(gone AS BIGINT) AS removed
FROM l
