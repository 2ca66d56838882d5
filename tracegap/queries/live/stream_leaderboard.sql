-- uses: eligible_laps
SELECT season, round_number, session_name, driver_code, min(lap_time_seconds) AS best_seconds,
    first(lap_number ORDER BY lap_time_seconds, lap_number) AS best_lap_number,
    count(DISTINCT lap_number) AS timed_laps,
    best_seconds - min(best_seconds) OVER field AS gap_seconds, (rank() OVER field)::INT AS place
FROM eligible_laps
GROUP BY season, round_number, session_name, driver_code
WINDOW field AS (PARTITION BY season, round_number, session_name ORDER BY min(lap_time_seconds))
