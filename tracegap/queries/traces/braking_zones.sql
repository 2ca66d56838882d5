-- uses: trace_steps
SELECT season, round_number, session_name, driver_code, lap_number, zone_number,
    count(*) AS samples,
    first(distance_m ORDER BY sample_index) AS start_m,
    last(distance_m ORDER BY sample_index) AS end_m,
    max(elapsed_seconds) - min(elapsed_seconds) AS duration_seconds,
    first(speed_kph ORDER BY sample_index) AS entry_speed_kph, min(speed_kph) AS min_speed_kph
FROM (
    SELECT *, count(*) FILTER (was_braking IS NOT TRUE) OVER (
        PARTITION BY season, round_number, session_name, driver_code, lap_number
        ORDER BY sample_index
    )::INT AS zone_number
    FROM trace_steps WHERE is_braking
)
GROUP BY ALL
