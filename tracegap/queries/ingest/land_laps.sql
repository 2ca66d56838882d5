-- uses: current_downloads
SELECT
    COLUMNS(lambda name: name <> 'download_id' AND NOT ends_with(name, '_us')),
    COLUMNS('^(.*)_us$') / 1e6 AS '\1_seconds'
FROM current_downloads JOIN feed_laps USING (download_id)
