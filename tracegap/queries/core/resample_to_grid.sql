-- uses: anchored_points
SELECT
    concat_ws('-', season, round_number, session_name, driver_code, grid_index) AS grid_point_id,
    driver_code, season, round_number, session_name, grid_index,
    x AS grid_relative_position, metres AS nominal_distance_m,
    speed_kph, seconds AS elapsed_seconds_at_grid
FROM anchored_points
WHERE is_best_trace
