-- uses: corner_gaps
SELECT driver_code, circuit_id,
    row_number() OVER (
        PARTITION BY driver_code, circuit_id
        ORDER BY round(avg(delta_change_seconds), 9) DESC, corner_number
    )::INT AS place,
    corner_id, corner_number, corner_name, count(*) AS sessions,
    count(*) FILTER (delta_change_seconds > 1e-9) AS losing_sessions,
    avg(delta_change_seconds) AS mean_loss_seconds,
    stddev_samp(delta_change_seconds) AS stddev_loss_seconds
FROM corner_gaps
GROUP BY driver_code, circuit_id, corner_id, corner_number, corner_name
QUALIFY place <= 3
