-- uses: fastest_laps, official_gaps
SELECT season, round_number, session_name, driver_code, team, lap_number, lap_time_seconds
FROM fastest_laps NATURAL JOIN official_gaps
