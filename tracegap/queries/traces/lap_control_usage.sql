-- uses: trace_steps
SELECT season, round_number, session_name, driver_code, lap_number, sum(span) AS duration_seconds,
    weighted_avg((throttle_pct >= 99)::INT, nullif(span, 0)) AS full_throttle_share,
    weighted_avg(is_braking::INT, nullif(span, 0)) AS braking_share,
    weighted_avg((drs >= 10)::INT, nullif(span, 0)) AS drs_open_share,
    weighted_avg(rpm, nullif(span, 0)) AS mean_rpm,
    count(*) FILTER (gear <> previous_gear) AS gear_changes
FROM trace_steps
GROUP BY ALL
