-- uses: stage_telemetry
SELECT * EXCLUDE (telemetry_sample_id) REPLACE (row_number() OVER lap AS sample_index)
FROM stage_telemetry
WHERE telemetry_sample_id IS NOT NULL AND distance_m IS NOT NULL AND elapsed_seconds IS NOT NULL
WINDOW lap AS (
    PARTITION BY season, round_number, session_name, driver_code, lap_number ORDER BY sample_index
)
