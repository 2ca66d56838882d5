-- uses: pole_laps, deciding_rulings, timed_laps
SELECT season, round_number, session_name,
    old.driver_code AS old_driver_code, old.lap_time_seconds AS old_lap_time_seconds,
    new.driver_code AS new_driver_code, new.lap_time_seconds AS new_lap_time_seconds
FROM pole_laps old
FULL JOIN (
    SELECT DISTINCT ON (season, round_number, session_name) *
    FROM timed_laps NATURAL LEFT JOIN deciding_rulings
    WHERE NOT coalesce(decision = 'deleted', is_deleted)
    ORDER BY lap_time_seconds, lap_start_time_seconds, driver_code
) new USING (season, round_number, session_name)
WHERE old.driver_code IS DISTINCT FROM new.driver_code
