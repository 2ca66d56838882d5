WITH stored AS (
    SELECT 'laps' AS kind, season, round_number, session_name, driver_code,
        lap_number AS order_value
    FROM laps
    UNION ALL
    SELECT 'telemetry', season, round_number, session_name, driver_code, distance FROM telemetry
)
SELECT kind, season, round_number, session_name,
    row_number() OVER (
        PARTITION BY kind, season, round_number, session_name
        ORDER BY driver_code NULLS LAST, order_value NULLS LAST
    ) AS row_position,
    driver_code, order_value
FROM stored
