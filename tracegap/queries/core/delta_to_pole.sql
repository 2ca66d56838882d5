-- uses: resample_to_grid, baseline_trace
SELECT
    grid_point_id, season, round_number, session_name, own.driver_code, grid_index,
    grid_relative_position, nominal_distance_m,
    elapsed_seconds_at_grid, pole_elapsed_seconds, speed_kph, pole_speed_kph,
    elapsed_seconds_at_grid - pole_elapsed_seconds AS delta_to_pole_seconds,
    speed_kph - pole_speed_kph AS speed_delta_kph,
    delta_to_pole_seconds - lag(delta_to_pole_seconds) OVER lap AS delta_change_seconds
FROM resample_to_grid own
JOIN baseline_trace USING (season, round_number, session_name, grid_index)
WINDOW lap AS (PARTITION BY season, round_number, session_name, own.driver_code ORDER BY grid_index)
