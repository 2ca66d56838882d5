-- uses: anchored_points, pole_laps
WITH compared AS (
    SELECT own.*, own.seconds - pole.seconds AS delta, delta - lag(delta) OVER (
        PARTITION BY season, round_number, session_name, own.driver_code, own.lap_number, grid_steps
        ORDER BY grid_index
    ) AS change
    FROM anchored_points own
    JOIN (
        FROM anchored_points
        SEMI JOIN pole_laps USING (season, round_number, session_name, driver_code)
        WHERE is_best_trace
    ) pole USING (season, round_number, session_name, grid_steps, grid_index)
)
SELECT grid_steps, season, round_number, session_name, driver_code, lap_number, is_best_trace,
    100 * floor(metres / 100)::INT AS segment_start_m,
    coalesce(sum(change), 0) AS delta_change_seconds,
    max_by(delta, grid_index) AS cumulative_delta_seconds,
    min(speed_kph) AS min_speed_kph, count(*) AS grid_points
FROM compared
GROUP BY ALL
