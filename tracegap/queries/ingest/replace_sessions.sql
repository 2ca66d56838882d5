-- uses: laps_after_landing, telemetry_after_landing, all_sessions
SELECT season, round_number, session_name,
    CASE WHEN download_id IS NULL THEN 'kept' WHEN was_stored THEN 'replaced' ELSE 'added' END
        AS outcome,
    count(*) FILTER (is_lap) AS lap_rows, count(*) FILTER (NOT is_lap) AS sample_rows,
    count(*) FILTER (deleted <> 0) AS deleted_rows, fsum(lap_time_seconds) AS total_lap_seconds
FROM (
    SELECT *, TRUE AS is_lap FROM laps_after_landing
    UNION ALL BY NAME SELECT *, FALSE AS is_lap FROM telemetry_after_landing
)
NATURAL LEFT JOIN current_downloads
NATURAL LEFT JOIN (SELECT *, TRUE AS was_stored FROM all_sessions)
GROUP BY ALL
