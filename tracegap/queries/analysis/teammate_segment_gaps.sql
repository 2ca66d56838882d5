-- uses: resample_to_grid, official_gaps
WITH points AS (
    SELECT *, first(driver_code) OVER (
        PARTITION BY season, round_number, session_name, team ORDER BY lap_time_seconds, driver_code
    ) AS leader_code
    FROM resample_to_grid NATURAL JOIN official_gaps
),
compared AS (
    SELECT own.*, leader.speed_kph AS leader_speed,
        own.elapsed_seconds_at_grid - leader.elapsed_seconds_at_grid AS delta,
        delta - lag(delta) OVER (
            PARTITION BY season, round_number, session_name, own.driver_code ORDER BY grid_index
        ) AS change
    FROM points own JOIN points leader USING (season, round_number, session_name, team, grid_index)
    WHERE leader.driver_code = leader.leader_code AND own.driver_code <> own.leader_code
)
SELECT season, round_number, session_name, driver_code, team, leader_code,
    100 * floor(nominal_distance_m / 100)::INT AS segment_start_m,
    coalesce(sum(change), 0) AS delta_change_seconds,
    max_by(delta, grid_index) AS cumulative_delta_seconds,
    avg(speed_kph) - avg(leader_speed) AS speed_delta_kph, count(*) AS grid_points
FROM compared
GROUP BY ALL
