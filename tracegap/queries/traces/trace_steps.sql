-- uses: trace_samples
SELECT *,
    distance_m - lag(distance_m) OVER lap AS step_m,
    elapsed_seconds - lag(elapsed_seconds) OVER lap AS step_seconds,
    coalesce(lead(elapsed_seconds) OVER lap - elapsed_seconds, 0) AS span,
    lag(gear IGNORE NULLS) OVER lap AS previous_gear,
    lag(is_braking IGNORE NULLS) OVER lap AS was_braking
FROM trace_samples
WINDOW lap AS (
    PARTITION BY season, round_number, session_name, driver_code, lap_number ORDER BY sample_index
)
