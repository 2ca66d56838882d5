-- uses: land_laps, land_telemetry
WITH drivers AS (
    SELECT season, round_number, session_name, driver_code,
        count(*) FILTER (is_lap) AS lap_rows, count(*) FILTER (NOT is_lap) AS sample_rows,
        count(lap_time_seconds) AS timed_rows
    FROM (
        SELECT *, TRUE AS is_lap FROM land_laps
        UNION ALL BY NAME SELECT *, FALSE AS is_lap FROM land_telemetry
    )
    GROUP BY ALL
)
SELECT season, round_number, session_name, download_id,
    sum(lap_rows)::BIGINT AS lap_rows, sum(sample_rows)::BIGINT AS sample_rows,
    count(*) FILTER (sample_rows > 0) AS traced_drivers,
    coalesce(string_agg(driver_code, ', ' ORDER BY driver_code) FILTER (timed_rows = 0), '')
        AS excluded_drivers
FROM drivers NATURAL JOIN current_downloads
GROUP BY ALL
