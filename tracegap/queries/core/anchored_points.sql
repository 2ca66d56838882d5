-- uses: grid_sizes, normalize_traces, nominal_scale
-- The grid points of every trace with their anchor samples, for each grid in grid_sizes.
WITH points AS (
    SELECT *, unnest(range(grid_steps + 1))::INT AS grid_index
    FROM (
        SELECT DISTINCT season, round_number, session_name, driver_code, lap_number, is_best_trace,
            unnest((SELECT list(grid_steps) FROM grid_sizes)) AS grid_steps
        FROM normalize_traces
    )
    NATURAL JOIN nominal_scale
),
anchors AS (
    SELECT DISTINCT ON (season, round_number, session_name, driver_code, lap_number, x)
        season, round_number, session_name, driver_code, lap_number, speed_kph,
        relative_position AS x, next_relative_position AS next_x,
        elapsed_seconds AS t, next_elapsed_seconds AS next_t
    FROM normalize_traces
    WHERE relative_position IS NOT NULL
    ORDER BY sample_index DESC
)
SELECT point.*, point.x * nominal_length_m AS metres, speed_kph, t AS anchor_seconds,
    t + coalesce((next_t - t) * (point.x - anchors.x) / (next_x - anchors.x), 0) AS seconds
FROM (SELECT *, grid_index / grid_steps::DOUBLE AS x FROM points) point
ASOF JOIN anchors USING (season, round_number, session_name, driver_code, lap_number, x)
