-- OK lines whose file was modified more than a day after the run started.
WITH j AS (
  SELECT m.run_id, m.line_no, m.path, f.modified,
         (epoch_us(f.modified) - epoch_us(strptime(m.run_id, '%Y%m%d-%H%M'))) / 3.6e9 AS lag_hours
  FROM manifest_lines m JOIN export_files f ON m.path = f.path
  WHERE (m.urls IS NULL OR m.urls <> '+++') AND m.flag = 'OK')
SELECT * FROM j WHERE lag_hours > 24
