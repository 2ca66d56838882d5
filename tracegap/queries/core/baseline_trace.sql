-- uses: resample_to_grid, pole_laps
SELECT season, round_number, session_name, driver_code, grid_index,
    elapsed_seconds_at_grid AS pole_elapsed_seconds, speed_kph AS pole_speed_kph
FROM resample_to_grid SEMI JOIN pole_laps USING (season, round_number, session_name, driver_code)
