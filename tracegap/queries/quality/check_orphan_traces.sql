SELECT season, round_number, session_name, driver_code, lap_number::INT AS lap_number,
    CASE
        WHEN (season, round_number, session_name, driver_code)
            IN (SELECT (season, round_number, session_name, driver_code) FROM laps) THEN 'lap'
        WHEN (season, round_number, session_name)
            IN (SELECT (season, round_number, session_name) FROM laps) THEN 'driver'
        ELSE 'session'
    END AS missing,
    sample_rows
FROM (
    SELECT season, round_number, session_name, driver_code, lap_number, count(*) AS sample_rows
    FROM telemetry
    ANTI JOIN laps USING (season, round_number, session_name, driver_code, lap_number)
    WHERE driver_code IS NOT NULL AND lap_number IS NOT NULL
    GROUP BY ALL
)
