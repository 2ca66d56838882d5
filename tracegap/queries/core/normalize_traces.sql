-- uses: trace_samples, axis_extent, fastest_laps
SELECT
    season, round_number, session_name, driver_code, lap_number, sample_index,
    distance_m, elapsed_seconds, speed_kph, lap_distance_m, relative_position,
    lead(relative_position) OVER lap AS next_relative_position,
    lead(elapsed_seconds) OVER lap AS next_elapsed_seconds,
    lap_time_seconds IS NOT NULL AS is_best_trace
FROM (
    SELECT *, if(lap_distance_m > 0, distance_m / lap_distance_m, NULL) AS relative_position
    FROM trace_samples NATURAL JOIN axis_extent
)
LEFT JOIN fastest_laps USING (season, round_number, session_name, driver_code, lap_number)
WINDOW lap AS (
    PARTITION BY season, round_number, session_name, driver_code, lap_number ORDER BY sample_index
)
