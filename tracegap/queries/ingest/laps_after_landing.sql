-- uses: land_laps
SELECT * FROM laps ANTI JOIN current_downloads USING (season, round_number, session_name)
UNION ALL BY NAME SELECT * FROM land_laps
