SELECT unnest([100, 500, 5000]) AS grid_steps
