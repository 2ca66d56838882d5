-- uses: trace_samples
SELECT *, grid_index / 500::DOUBLE AS grid_relative_position
FROM (
    SELECT *, unnest(range(501))::INT AS grid_index
    FROM (SELECT DISTINCT season, round_number, session_name, driver_code FROM trace_samples)
)
