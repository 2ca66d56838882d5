-- uses: land_laps, land_telemetry
SELECT season, round_number, session_name, driver_code, download_id,
    CASE WHEN count(lap_time_seconds) = 0 THEN 'no_timed_lap' ELSE 'no_samples' END AS reason,
    count(*) AS lap_rows, min(lap_time_seconds) AS best_lap_seconds
FROM land_laps
ANTI JOIN land_telemetry USING (season, round_number, session_name, driver_code)
JOIN current_downloads USING (season, round_number, session_name)
WHERE driver_code IS NOT NULL
GROUP BY season, round_number, session_name, driver_code, download_id
