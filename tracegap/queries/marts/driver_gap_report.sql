-- uses: segment_gaps
SELECT season, round_number, session_name, driver_code, segment_start_m, segment_end_m,
    delta_change_seconds, cumulative_delta_seconds, min_speed_kph,
    if(delta_change_seconds > 0, 'loss', 'gain') AS outcome
FROM segment_gaps
WHERE driver_code = upper('zav1')
ORDER BY ALL
