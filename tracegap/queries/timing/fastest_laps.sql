-- uses: stage_laps
SELECT DISTINCT ON (season, round_number, session_name, driver_code)
    season, round_number, session_name, driver_code, lap_number, lap_time_seconds,
    lap_start_time_seconds, is_deleted, sector1_seconds, sector2_seconds, sector3_seconds, compound
FROM stage_laps
WHERE driver_code IS NOT NULL AND lap_time_seconds IS NOT NULL
ORDER BY lap_time_seconds, lap_number, lap_start_time_seconds, is_deleted,
    sector1_seconds, sector2_seconds, sector3_seconds, compound
