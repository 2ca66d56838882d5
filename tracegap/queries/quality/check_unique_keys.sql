-- uses: stage_laps, driver_dimension
SELECT 'stage_laps' AS relation, season, round_number, session_name, lap_id AS key_value,
    count(*) AS row_count, count(DISTINCT stage_laps) AS distinct_rows
FROM stage_laps WHERE lap_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'driver_dimension', season, round_number, session_name, driver_code,
    count(*), count(DISTINCT driver_dimension)
FROM driver_dimension WHERE driver_code IS NOT NULL GROUP BY ALL HAVING count(*) > 1
