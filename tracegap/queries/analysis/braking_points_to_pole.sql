-- uses: braking_zones, best_trace_lengths, pole_laps
WITH zones AS (
    SELECT zone.*, lap_distance_m, start_m / lap_distance_m AS place,
        zone.driver_code = pole.driver_code AS is_pole
    FROM braking_zones zone
    JOIN best_trace_lengths USING (season, round_number, session_name, driver_code, lap_number)
    JOIN pole_laps pole USING (season, round_number, session_name)
    WHERE lap_distance_m > 0
)
SELECT DISTINCT ON (1, 2, 3, 4, 5)
    own.season, own.round_number, own.session_name, own.driver_code, own.zone_number,
    own.place AS relative_position, pole.zone_number AS pole_zone_number,
    (own.place - pole.place) * pole.lap_distance_m AS later_by_m,
    own.entry_speed_kph - pole.entry_speed_kph AS entry_speed_delta_kph
FROM zones own
LEFT JOIN zones pole
    ON pole.is_pole AND own.season = pole.season AND own.round_number = pole.round_number
    AND own.session_name = pole.session_name AND abs(own.place - pole.place) <= 0.02
WHERE NOT own.is_pole
ORDER BY abs(own.place - pole.place), pole.zone_number
