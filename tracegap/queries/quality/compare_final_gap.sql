-- uses: delta_to_pole, official_gaps
SELECT DISTINCT ON (season, round_number, session_name, driver_code)
    season, round_number, session_name, driver_code,
    delta_to_pole_seconds AS interpolated_gap_seconds, total_gap_seconds AS official_gap_seconds,
    abs(delta_to_pole_seconds - total_gap_seconds) AS difference_seconds
FROM delta_to_pole NATURAL JOIN official_gaps
ORDER BY grid_index DESC
