-- uses: trace_steps
SELECT season, round_number, session_name, driver_code, lap_number, count(*) AS samples,
    avg(step_m) AS mean_step_m, max(step_m) AS max_step_m,
    avg(step_seconds) AS mean_step_seconds, max(step_seconds) AS max_step_seconds,
    count(*) FILTER (step_m = 0) AS still_steps, count(*) FILTER (step_m < 0) AS backward_steps
FROM trace_steps
GROUP BY ALL
