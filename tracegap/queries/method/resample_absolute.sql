-- uses: normalize_traces, best_trace_lengths
SELECT point.*,
    elapsed_seconds + (next_seconds - elapsed_seconds) * (grid_distance_m - distance_m)
        / (next_m - distance_m) AS elapsed_seconds_at_grid,
    speed_kph
FROM (
    SELECT season, round_number, session_name, driver_code,
        unnest(generate_series(0, floor(shortest)::INT, 10))::INT AS grid_distance_m
    FROM (
        SELECT *,
            min(lap_distance_m) OVER (PARTITION BY season, round_number, session_name) AS shortest
        FROM best_trace_lengths WHERE lap_distance_m > 0
    )
) point
ASOF JOIN (
    SELECT DISTINCT ON (season, round_number, session_name, driver_code, distance_m)
        *, next_elapsed_seconds AS next_seconds, lead(distance_m) OVER (
            PARTITION BY season, round_number, session_name, driver_code ORDER BY sample_index
        ) AS next_m
    FROM normalize_traces WHERE is_best_trace
    ORDER BY sample_index DESC
) anchor
    ON point.season = anchor.season AND point.round_number = anchor.round_number
    AND point.session_name = anchor.session_name AND point.driver_code = anchor.driver_code
    AND grid_distance_m::DOUBLE >= distance_m
WHERE next_m IS NOT NULL
