WITH RECURSIVE teammates AS (
    SELECT DISTINCT one.driver_code, other.driver_code AS teammate
    FROM laps one JOIN laps other USING (season, round_number, session_name, team)
    WHERE one.driver_code <> other.driver_code
),
reaches (driver_code, code) AS (
    SELECT DISTINCT driver_code, driver_code FROM laps WHERE driver_code IS NOT NULL
    UNION
    SELECT teammate, code FROM reaches JOIN teammates USING (driver_code) WHERE code < teammate
)
SELECT driver_code, min(code) AS group_code, count(*) OVER (PARTITION BY min(code)) AS group_size
FROM reaches
GROUP BY driver_code
