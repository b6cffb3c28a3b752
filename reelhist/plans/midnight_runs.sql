-- Runs whose listed OK files carry two or more dates.
SELECT m.run_id, min(CAST(f.modified AS DATE)) AS first_date, max(CAST(f.modified AS DATE)) AS last_date,
       CAST(count(DISTINCT CAST(f.modified AS DATE)) AS BIGINT) AS n_dates
FROM manifest_lines m JOIN export_files f ON m.path = f.path
WHERE (m.urls IS NULL OR m.urls <> '+++') AND m.flag = 'OK'
GROUP BY m.run_id HAVING count(DISTINCT CAST(f.modified AS DATE)) >= 2
