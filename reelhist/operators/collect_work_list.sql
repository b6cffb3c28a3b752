-- Active channels as work-list entries starting as failed.
SELECT url, 'failed' AS status, 'none' AS path, name, category, yt_channel_id
FROM channels WHERE flag_closed = 0
