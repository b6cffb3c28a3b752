-- Listed files no OK manifest line names.
SELECT path, CAST(modified AS DATE) AS data_date, size_bytes FROM export_files f
WHERE NOT EXISTS (SELECT 1 FROM manifest_lines m WHERE m.flag = 'OK' AND m.path = f.path)
