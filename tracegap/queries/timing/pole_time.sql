-- uses: official_gaps, pole_laps
SELECT DISTINCT season, round_number, session_name,
    pole_lap_time_seconds, pole_laps.driver_code AS pole_code
FROM official_gaps LEFT JOIN pole_laps USING (season, round_number, session_name)
