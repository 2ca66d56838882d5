-- uses: resample_to_grid, pole_laps
WITH splits AS (
    SELECT season, round_number, session_name, driver_code,
        (exit.grid_index // 20)::INT AS minisector,
        exit.elapsed_seconds_at_grid - entry.elapsed_seconds_at_grid AS seconds,
        min(seconds) OVER (PARTITION BY season, round_number, session_name, minisector) AS best
    FROM resample_to_grid entry
    JOIN resample_to_grid exit USING (season, round_number, session_name, driver_code)
    WHERE entry.grid_index % 20 = 0 AND exit.grid_index = entry.grid_index + 20 AND seconds > 1e-9
)
SELECT season, round_number, session_name, minisector, count(*) AS drivers,
    min(splits.driver_code) FILTER (seconds - best <= 1e-9) AS driver_code,
    best AS best_seconds,
    min(seconds) FILTER (splits.driver_code = pole_laps.driver_code) AS pole_seconds,
    if(count(*) OVER lap = 25, sum(best) OVER lap, NULL) AS ideal_lap_seconds
FROM splits LEFT JOIN pole_laps USING (season, round_number, session_name)
GROUP BY season, round_number, session_name, minisector, best
WINDOW lap AS (PARTITION BY season, round_number, session_name)
