-- Video id of every distinct export link.
SELECT url, regexp_replace(replace(url, 'https://www.tube.example/watch?v=', ''), '\A[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS yt_reel_id
FROM (SELECT DISTINCT url FROM export_rows WHERE url IS NOT NULL)
