-- replacing: grid_sizes = compared_grid_sizes
-- uses: segments_of_any_lap
WITH changes AS (
    SELECT season, round_number, session_name, driver_code, segment_start_m, grid_steps,
        delta_change_seconds
    FROM segments_of_any_lap WHERE is_best_trace
),
pairs AS (
    SELECT season, round_number, session_name, grid_steps,
        abs(other.delta_change_seconds - standard.delta_change_seconds) AS difference
    FROM (FROM changes WHERE grid_steps <> 500) other
    FULL JOIN (
        SELECT * REPLACE (unnest([100, 5000]) AS grid_steps) FROM changes WHERE grid_steps = 500
    ) standard USING (season, round_number, session_name, driver_code, segment_start_m, grid_steps)
)
SELECT season, round_number, session_name, grid_steps,
    count(difference) AS paired_segments, count(*) - count(difference) AS unpaired_segments,
    avg(difference) AS mean_abs_difference_seconds, max(difference) AS max_abs_difference_seconds
FROM pairs
GROUP BY ALL
