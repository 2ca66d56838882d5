-- uses: segments_of_any_lap
SELECT * EXCLUDE (grid_steps) FROM segments_of_any_lap
