-- uses: fastest_laps, eligible_laps, official_gaps
SELECT season, round_number, session_name, driver_code, lap_number, lap_time_seconds,
    best_legal_seconds, best_legal_seconds - lap_time_seconds AS time_lost_seconds,
    is_pole_sitter AS was_session_fastest
FROM fastest_laps
NATURAL JOIN official_gaps
NATURAL LEFT JOIN (
    SELECT season, round_number, session_name, driver_code,
        min(lap_time_seconds) AS best_legal_seconds
    FROM eligible_laps GROUP BY ALL
)
WHERE is_deleted
