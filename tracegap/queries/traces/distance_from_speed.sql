-- uses: trace_samples
WITH steps AS (
    SELECT *, distance_m - first(distance_m) OVER lap AS recorded,
        (elapsed_seconds - lag(elapsed_seconds) OVER lap)
            * (speed_kph + lag(speed_kph) OVER lap) / 2 / 3.6 AS covered
    FROM trace_samples
    WHERE speed_kph IS NOT NULL
    WINDOW lap AS (
        PARTITION BY season, round_number, session_name, driver_code, lap_number
        ORDER BY sample_index
    )
),
totals AS (
    SELECT *, sum(coalesce(covered, 0)) OVER (
        PARTITION BY season, round_number, session_name, driver_code, lap_number
        ORDER BY sample_index
    ) AS integrated
    FROM steps
)
SELECT season, round_number, session_name, driver_code, lap_number, count(*) AS samples,
    max_by(integrated, sample_index) AS integrated_m, max_by(recorded, sample_index) AS recorded_m,
    max_by(recorded - integrated, sample_index) AS drift_m,
    max(abs(recorded - integrated)) AS max_abs_drift_m
FROM totals
GROUP BY ALL
