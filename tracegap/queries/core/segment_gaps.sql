-- uses: delta_to_pole, official_gaps
SELECT
    concat_ws('-', season, round_number, session_name, driver_code, start_m) AS gap_id,
    season, round_number, session_name, driver_code, team,
    start_m AS segment_start_m, start_m + 100 AS segment_end_m,
    coalesce(fsum(delta_change_seconds), 0) AS delta_change_seconds,
    last(delta_to_pole_seconds ORDER BY grid_index) AS cumulative_delta_seconds,
    favg(speed_kph) AS avg_speed_kph, favg(pole_speed_kph) AS pole_avg_speed_kph,
    favg(speed_kph) - favg(pole_speed_kph) AS speed_delta_kph, min(speed_kph) AS min_speed_kph,
    lap_time_seconds, pole_lap_time_seconds, total_gap_seconds, is_pole_sitter,
    count(*) AS grid_points
FROM (SELECT *, 100 * floor(nominal_distance_m / 100)::INT AS start_m FROM delta_to_pole)
JOIN official_gaps USING (season, round_number, session_name, driver_code)
GROUP BY ALL
