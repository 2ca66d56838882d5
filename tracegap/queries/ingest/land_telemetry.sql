-- uses: current_downloads
SELECT season, round_number, session_name, driver_code, lap_number,
    distance, time_us / 1e6 AS time_seconds, speed, throttle, brake, n_gear, rpm, drs
FROM current_downloads
JOIN feed_samples USING (download_id)
SEMI JOIN (
    SELECT DISTINCT ON (download_id, driver_code) *
    FROM feed_laps WHERE lap_time_us IS NOT NULL
    ORDER BY lap_time_us, lap_number
) USING (download_id, driver_code, lap_number)
