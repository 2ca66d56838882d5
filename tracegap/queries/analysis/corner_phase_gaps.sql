-- uses: delta_to_pole
SELECT season, round_number, session_name, driver_code,
    corner_id, circuit_id, corner_number, corner_name,
    coalesce(sum(delta_change_seconds) FILTER (nominal_distance_m < apex_m), 0)
        AS entry_change_seconds,
    coalesce(sum(delta_change_seconds) FILTER (nominal_distance_m >= apex_m), 0)
        AS exit_change_seconds
FROM delta_to_pole NATURAL JOIN session_calendar NATURAL JOIN corners
WHERE apex_m IS NOT NULL AND entry_m <= nominal_distance_m AND nominal_distance_m < exit_m
GROUP BY ALL
