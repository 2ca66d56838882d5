SELECT season, round_number, session_name FROM laps
UNION
SELECT season, round_number, session_name FROM telemetry
