-- uses: resample_absolute, pole_laps, official_gaps, best_trace_lengths
WITH final_deltas AS (
    SELECT season, round_number, session_name, own.driver_code,
        max_by(own.elapsed_seconds_at_grid - pole.elapsed_seconds_at_grid, grid_distance_m) AS delta
    FROM resample_absolute own
    JOIN (
        FROM resample_absolute
        SEMI JOIN pole_laps USING (season, round_number, session_name, driver_code)
    ) pole USING (season, round_number, session_name, grid_distance_m)
    WHERE own.driver_code <> pole.driver_code
    GROUP BY ALL
)
SELECT season, round_number, session_name, count(*) AS drivers,
    count(*) FILTER (miss < -1e-9) AS underestimated,
    min(miss) AS min_error_seconds, max(miss) AS max_error_seconds, avg(miss) AS mean_error_seconds,
    CASE WHEN least(max(miss) - min(miss), max(lap_distance_m) - min(lap_distance_m)) >= 1e-9
        THEN corr(miss, lap_distance_m) END AS corr_lap_length,
    CASE WHEN least(max(miss) - min(miss), max(lap_time_seconds) - min(lap_time_seconds)) >= 1e-9
        THEN corr(miss, lap_time_seconds) END AS corr_lap_time
FROM (
    SELECT *, delta - total_gap_seconds AS miss
    FROM final_deltas NATURAL JOIN official_gaps NATURAL JOIN best_trace_lengths
)
GROUP BY ALL
