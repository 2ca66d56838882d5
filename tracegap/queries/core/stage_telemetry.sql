SELECT
    season || '-' || printf('%02d', round_number) || '-' || session_name || '-' || driver_code
        || '-' || lap_number::INT || '-' || row_number() OVER lap AS telemetry_sample_id,
    season, round_number, session_name, driver_code, lap_number::INT AS lap_number,
    row_number() OVER lap AS sample_index,
    distance AS distance_m, time_seconds AS elapsed_seconds, speed AS speed_kph,
    throttle AS throttle_pct, brake AS is_braking, n_gear AS gear, rpm, drs
FROM telemetry
WINDOW lap AS (
    PARTITION BY season, round_number, session_name, driver_code, lap_number
    ORDER BY time_seconds, distance, speed, throttle, brake, n_gear, rpm, drs
)
