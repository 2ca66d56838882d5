-- uses: stage_laps
SELECT * FROM stage_laps WHERE driver_code IS NOT NULL AND lap_time_seconds IS NOT NULL
