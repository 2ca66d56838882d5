-- uses: fastest_laps, pole_laps, stage_laps
SELECT season, round_number, session_name, own.driver_code, own.lap_time_seconds,
    own.sector1_seconds - pole.sector1_seconds AS sector1_gap_seconds,
    own.sector2_seconds - pole.sector2_seconds AS sector2_gap_seconds,
    own.sector3_seconds - pole.sector3_seconds AS sector3_gap_seconds,
    theoretical_best_seconds, own.lap_time_seconds - theoretical_best_seconds AS unused_seconds
FROM fastest_laps own
NATURAL LEFT JOIN (
    SELECT season, round_number, session_name, driver_code,
        min(sector1_seconds) + min(sector2_seconds) + min(sector3_seconds)
            AS theoretical_best_seconds
    FROM stage_laps WHERE NOT is_deleted GROUP BY ALL
)
LEFT JOIN pole_laps pole USING (season, round_number, session_name)
