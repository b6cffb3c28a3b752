-- Manifest channel ids unknown to the channel table.
WITH ids AS (
  SELECT run_id, regexp_replace(ch_id, '\A[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS id
  FROM manifest_lines WHERE urls IS NULL OR urls <> '+++')
SELECT id AS yt_channel_id, CAST(count(*) AS BIGINT) AS n_lines, max(run_id) AS last_run
FROM ids
WHERE id IS NOT NULL AND id <> ''
  AND id NOT IN (SELECT regexp_replace(yt_channel_id, '\A[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') FROM channels
                 WHERE yt_channel_id IS NOT NULL)
GROUP BY id
