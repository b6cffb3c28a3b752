-- Channel-list lines as work-list entries without a channel id.
SELECT regexp_replace(url, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS url, 'failed' AS status, 'none' AS path,
       regexp_replace(name, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS name, category, NULL::VARCHAR AS yt_channel_id
FROM channel_list
