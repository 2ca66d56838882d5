-- uses: normalize_traces
SELECT DISTINCT season, round_number, session_name, driver_code, lap_number, lap_distance_m
FROM normalize_traces
WHERE is_best_trace
