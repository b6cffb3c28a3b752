-- Per run: listed files of OK lines, their date range and the date of the last such line.
WITH d AS (
  SELECT m.run_id, m.line_no, m.flag, CAST(f.modified AS DATE) AS data_date
  FROM manifest_lines m LEFT JOIN export_files f ON m.path = f.path
  WHERE m.urls IS NULL OR m.urls <> '+++')
SELECT run_id,
       CAST(count(*) FILTER (WHERE flag = 'OK' AND data_date IS NOT NULL) AS BIGINT) AS n_files,
       min(data_date) FILTER (WHERE flag = 'OK' AND data_date IS NOT NULL) AS first_date,
       max(data_date) FILTER (WHERE flag = 'OK' AND data_date IS NOT NULL) AS last_date,
       arg_max(data_date, line_no) FILTER (WHERE flag = 'OK' AND data_date IS NOT NULL) AS run_date
FROM d GROUP BY run_id
