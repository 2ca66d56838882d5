-- uses: anchored_points
SELECT season, round_number, session_name, driver_code, count(*) AS grid_points,
    max(abs(seconds - anchor_seconds)) AS max_error_seconds,
    avg(abs(seconds - anchor_seconds)) AS mean_error_seconds,
    sqrt(avg((seconds - anchor_seconds) ** 2)) AS rms_error_seconds
FROM anchored_points
WHERE is_best_trace
GROUP BY ALL
