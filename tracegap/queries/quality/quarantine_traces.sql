-- uses: stage_telemetry, trace_coverage
SELECT season, round_number, session_name, driver_code, lap_number, count(*) AS sample_rows,
    CASE
        WHEN count(distance_m + elapsed_seconds) < count(*) THEN 'missing_value'
        WHEN count(lap_time_seconds) = 0 THEN 'no_lap_time'
        WHEN count(DISTINCT elapsed_seconds) < 2 OR max(distance_m) <= 0 THEN 'degenerate'
        WHEN count(DISTINCT (elapsed_seconds, distance_m)) > count(DISTINCT elapsed_seconds)
            THEN 'conflicting_time'
        WHEN list(distance_m ORDER BY elapsed_seconds) <> list(distance_m ORDER BY distance_m)
            THEN 'backward'
        WHEN NOT bool_and(covers_lap) THEN 'incomplete'
        ELSE 'accepted'
    END AS verdict
FROM stage_telemetry NATURAL LEFT JOIN trace_coverage
WHERE telemetry_sample_id IS NOT NULL
GROUP BY ALL
