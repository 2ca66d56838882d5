SELECT * REPLACE (if(deleted <> 0, NULL, lap_time_seconds) AS lap_time_seconds) FROM laps
