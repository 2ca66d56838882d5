-- uses: trace_samples
SELECT season, round_number, session_name, driver_code, lap_number,
    max(distance_m) AS lap_distance_m
FROM trace_samples
GROUP BY ALL
