-- uses: trace_samples, stage_laps
SELECT *, duration_seconds - lap_time_seconds AS surplus_seconds,
    (abs(round(surplus_seconds * 1e6)) <= 10000) IS TRUE AS covers_lap
FROM (
    SELECT season, round_number, session_name, driver_code, lap_number,
        max(elapsed_seconds) - min(elapsed_seconds) AS duration_seconds
    FROM trace_samples GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT season, round_number, session_name, driver_code, lap_number,
        min(lap_time_seconds) AS lap_time_seconds
    FROM stage_laps GROUP BY ALL
)
