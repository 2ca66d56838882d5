SELECT *,
    min(lap_time_seconds) OVER field AS pole_lap_time_seconds,
    lap_time_seconds - min(lap_time_seconds) OVER field AS total_gap_seconds,
    rank() OVER field = 1 AS is_pole_sitter,
    (rank() OVER field)::INT AS place
FROM (
    SELECT season, round_number, session_name, driver_code,
        min(team) AS team, min(lap_time_seconds) AS lap_time_seconds
    FROM laps WHERE driver_code IS NOT NULL GROUP BY ALL
)
WHERE lap_time_seconds IS NOT NULL
WINDOW field AS (PARTITION BY season, round_number, session_name ORDER BY lap_time_seconds)
