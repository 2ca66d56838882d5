-- uses: trace_samples, fastest_laps
SELECT * EXCLUDE (sample_index)
FROM trace_samples
SEMI JOIN fastest_laps USING (season, round_number, session_name, driver_code, lap_number)
