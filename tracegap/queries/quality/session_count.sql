SELECT count(DISTINCT (season, round_number, session_name)) AS session_count FROM laps
