-- uses: land_laps
WITH sides AS (
    SELECT season, round_number, session_name, driver_code, lap_number::INT AS lap_number,
        min(lap_time_seconds) FILTER (NOT is_new) AS old_seconds,
        min(lap_time_seconds) FILTER (is_new) AS new_seconds,
        bool_or((deleted <> 0) IS TRUE) FILTER (NOT is_new) AS old_deleted,
        bool_or((deleted <> 0) IS TRUE) FILTER (is_new) AS new_deleted
    FROM (
        SELECT *, FALSE AS is_new FROM laps
        UNION ALL BY NAME SELECT *, TRUE AS is_new FROM land_laps
    )
    SEMI JOIN current_downloads USING (season, round_number, session_name)
    WHERE driver_code IS NOT NULL AND lap_number IS NOT NULL
    GROUP BY ALL
)
SELECT season, round_number, session_name, driver_code, lap_number,
    CASE WHEN old_deleted IS NULL THEN 'added' WHEN new_deleted IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    old_seconds, new_seconds, old_deleted, new_deleted
FROM sides
WHERE old_deleted IS DISTINCT FROM new_deleted
    OR (old_seconds IS NULL) <> (new_seconds IS NULL)
    OR abs(old_seconds - new_seconds) > 5e-7
