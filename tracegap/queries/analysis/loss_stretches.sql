-- uses: segment_gaps
SELECT season, round_number, session_name, driver_code,
    min(segment_start_m) AS start_m, max(segment_end_m) AS end_m, count(*) AS segments,
    sum(delta_change_seconds) AS loss_seconds, min(min_speed_kph) AS min_speed_kph,
    row_number() OVER (
        PARTITION BY season, round_number, session_name, driver_code
        ORDER BY round(loss_seconds, 9) DESC, start_m
    )::INT AS place
FROM (
    SELECT *, segment_start_m - 100 * row_number() OVER (
        PARTITION BY season, round_number, session_name, driver_code ORDER BY segment_start_m
    ) AS island
    FROM segment_gaps WHERE delta_change_seconds > 1e-9
)
GROUP BY season, round_number, session_name, driver_code, island
