-- uses: stage_laps, stage_telemetry
SELECT * FROM (
    SELECT 'stage_laps' AS relation, unnest([
        if(lap_id IS NULL, 'lap_id', NULL), if(driver_code IS NULL, 'driver_code', NULL),
        if(lap_number IS NULL, 'lap_number', NULL), if(season IS NULL, 'season', NULL)
    ]) AS column_name, season, round_number, session_name, driver_code, lap_number, lap_id AS row_id
    FROM stage_laps
    UNION ALL
    SELECT 'stage_telemetry', unnest([
        if(telemetry_sample_id IS NULL, 'telemetry_sample_id', NULL),
        if(driver_code IS NULL, 'driver_code', NULL), if(distance_m IS NULL, 'distance_m', NULL),
        if(elapsed_seconds IS NULL, 'elapsed_seconds', NULL)
    ]), season, round_number, session_name, driver_code, lap_number, telemetry_sample_id
    FROM stage_telemetry
)
WHERE column_name IS NOT NULL
