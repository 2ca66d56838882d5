-- uses: pole_laps, fastest_laps, resample_to_grid
WITH sampled AS (
    SELECT season, round_number, session_name, driver_code,
        count(DISTINCT lap_number) AS sampled_laps
    FROM telemetry WHERE driver_code IS NOT NULL GROUP BY ALL
),
findings AS (
    SELECT season, round_number, session_name, 'lap' AS kind FROM laps
    UNION ALL SELECT season, round_number, session_name, 'sample' FROM telemetry
    UNION ALL SELECT season, round_number, session_name, 'pole' FROM pole_laps
    UNION ALL SELECT season, round_number, session_name, 'pole trace' FROM pole_laps
        SEMI JOIN resample_to_grid USING (season, round_number, session_name, driver_code)
    UNION ALL SELECT season, round_number, session_name, 'no laps' FROM sampled
        ANTI JOIN laps USING (season, round_number, session_name, driver_code)
    UNION ALL SELECT season, round_number, session_name, 'no grid' FROM fastest_laps
        ANTI JOIN resample_to_grid USING (season, round_number, session_name, driver_code)
    UNION ALL SELECT season, round_number, session_name, 'several' FROM sampled
        WHERE sampled_laps > 1
)
SELECT season, round_number, session_name,
    count(*) FILTER (kind = 'lap') AS lap_rows, count(*) FILTER (kind = 'sample') AS sample_rows,
    bool_or(kind = 'pole') AS has_pole, bool_or(kind = 'pole trace') AS has_pole_trace,
    count(*) FILTER (kind = 'no laps') AS drivers_without_laps,
    count(*) FILTER (kind = 'no grid') AS timed_drivers_without_grid,
    count(*) FILTER (kind = 'several') AS drivers_with_several_laps,
    bool_or(kind = 'pole trace') AND NOT bool_or(kind IN ('no laps', 'no grid')) AS is_consistent
FROM findings
GROUP BY ALL
