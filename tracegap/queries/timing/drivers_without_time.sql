SELECT season, round_number, session_name, driver_code, count(*) AS lap_rows
FROM laps
WHERE driver_code IS NOT NULL
GROUP BY ALL
HAVING count(lap_time_seconds) = 0
