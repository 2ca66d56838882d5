-- uses: eligible_laps
SELECT DISTINCT ON (season, round_number, session_name)
    season, round_number, session_name, driver_code, lap_number, lap_time_seconds,
    lap_start_time_seconds, sector1_seconds, sector2_seconds, sector3_seconds
FROM eligible_laps
ORDER BY lap_time_seconds, lap_start_time_seconds, driver_code, lap_number,
    sector1_seconds, sector2_seconds, sector3_seconds
