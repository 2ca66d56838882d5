-- uses: segment_gaps
WITH states AS (
    SELECT *, cumulative_delta_seconds < -1e-9 AS ahead, lag(ahead) OVER lap AS was_ahead,
        was_ahead AND NOT bool_or(ahead) OVER (
            lap ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
        ) AS turns
    FROM segment_gaps
    WINDOW lap AS (
        PARTITION BY season, round_number, session_name, driver_code ORDER BY segment_start_m
    )
)
SELECT season, round_number, session_name, driver_code, count(*) FILTER (ahead) AS segments_ahead,
    -min(cumulative_delta_seconds) FILTER (ahead) AS best_lead_seconds,
    count(*) FILTER (ahead <> was_ahead) AS lead_changes,
    min(segment_start_m) FILTER (turns) AS turning_segment_start_m,
    min(delta_change_seconds) FILTER (turns) AS turning_change_seconds,
    min(min_speed_kph) FILTER (turns) AS turning_min_speed_kph
FROM states
GROUP BY ALL
