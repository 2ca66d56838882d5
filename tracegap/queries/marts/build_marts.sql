-- uses: all_sessions, check_sector_sums, check_final_delta, driver_dimension, segment_gaps
WITH findings AS (
    SELECT season, round_number, session_name, 1 AS gate FROM stage_laps
        GROUP BY season, round_number, session_name, lap_id HAVING count(lap_id) <> 1
    UNION ALL SELECT season, round_number, session_name, 1 FROM telemetry
        WHERE driver_code IS NULL OR lap_number + distance + time_seconds IS NULL
    UNION ALL SELECT season, round_number, session_name, 1 FROM check_sector_sums
    UNION ALL SELECT season, round_number, session_name, 2 FROM driver_dimension
        GROUP BY season, round_number, session_name, driver_code
        HAVING count(*) > 1 OR count(team) = 0
    UNION ALL SELECT season, round_number, session_name, 3 FROM check_final_delta
    UNION ALL SELECT season, round_number, session_name, 4 FROM segment_gaps
    UNION ALL SELECT season, round_number, session_name, 5 FROM all_sessions
)
SELECT season, round_number, session_name,
    ['staging_failed', 'dimension_failed', 'reconciliation_failed', 'published', 'no_gaps'][gate]
        AS status,
    coalesce(dimension_rows, 0) AS dimension_rows, coalesce(fact_rows, 0) AS fact_rows,
    total_change_seconds
FROM (SELECT season, round_number, session_name, min(gate) AS gate FROM findings GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT season, round_number, session_name, 4 AS gate, count(*) AS dimension_rows
    FROM driver_dimension GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT season, round_number, session_name, 4 AS gate, count(*) AS fact_rows,
        fsum(delta_change_seconds) AS total_change_seconds
    FROM segment_gaps GROUP BY ALL
)
