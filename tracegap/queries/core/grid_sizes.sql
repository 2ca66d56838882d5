SELECT 500 AS grid_steps
