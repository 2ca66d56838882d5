-- uses: stage_laps
SELECT lap_id, season, round_number, session_name, driver_code, lap_number, lap_time_seconds,
    sector1_seconds + sector2_seconds + sector3_seconds AS sum_of_sectors_seconds,
    abs(sum_of_sectors_seconds - lap_time_seconds) AS difference_seconds
FROM stage_laps
WHERE difference_seconds > 0.05
