-- uses: delta_to_pole
SELECT season, round_number, session_name, driver_code,
    corner_id, circuit_id, corner_number, corner_name, count(*) AS grid_points,
    coalesce(sum(delta_change_seconds), 0) AS delta_change_seconds,
    max_by(delta_to_pole_seconds, grid_index) AS exit_delta_seconds,
    min(speed_kph) AS min_speed_kph, min(pole_speed_kph) AS pole_min_speed_kph
FROM delta_to_pole NATURAL JOIN session_calendar NATURAL JOIN corners
WHERE entry_m <= nominal_distance_m AND nominal_distance_m < exit_m
GROUP BY ALL
