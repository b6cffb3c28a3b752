-- Per run: data lines, OK lines, failed lines.
SELECT run_id, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE flag = 'OK') AS BIGINT) AS n_ok,
       CAST(count(*) FILTER (WHERE flag = 'failed') AS BIGINT) AS n_failed
FROM manifest_lines WHERE urls IS NULL OR urls <> '+++' GROUP BY run_id
