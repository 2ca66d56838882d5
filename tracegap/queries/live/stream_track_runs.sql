WITH moments AS (
    SELECT season, round_number, session_name, driver_code, lap_start_date,
        count(*) AS lap_rows, min(lap_time_seconds) AS best_seconds,
        lap_start_date > lag(lap_start_date) OVER (
            PARTITION BY season, round_number, session_name, driver_code ORDER BY lap_start_date
        ) + INTERVAL 300 SECONDS AS leaves_garage
    FROM laps
    WHERE driver_code IS NOT NULL AND lap_start_date IS NOT NULL
    GROUP BY season, round_number, session_name, driver_code, lap_start_date
)
SELECT season, round_number, session_name, driver_code,
    min(lap_start_date) AS first_lap_at, max(lap_start_date) AS last_lap_at,
    sum(lap_rows)::BIGINT AS lap_rows, min(best_seconds) AS best_seconds
FROM (
    SELECT *, count(*) FILTER (leaves_garage) OVER (
        PARTITION BY season, round_number, session_name, driver_code ORDER BY lap_start_date
    ) AS run
    FROM moments
)
GROUP BY season, round_number, session_name, driver_code, run
