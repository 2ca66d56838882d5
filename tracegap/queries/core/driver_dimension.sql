SELECT DISTINCT season, round_number, session_name, driver_code, driver_number, team FROM laps
