-- uses: trace_samples
SELECT DISTINCT ON (season, round_number, session_name, driver_code, lap_number, corner_id)
    season, round_number, session_name, driver_code, lap_number, corner_id, apex_m,
    if(distance_m <= apex_m,
        COLUMNS('^(distance_m|elapsed_seconds|speed_kph|throttle_pct|gear)$'), NULL)
        AS '\1'
FROM trace_samples NATURAL JOIN session_calendar NATURAL JOIN corners
ORDER BY if(trace_samples.distance_m <= apex_m, trace_samples.distance_m, NULL) DESC,
    sample_index DESC
