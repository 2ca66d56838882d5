WITH spans AS (
    SELECT download_id, driver_code, lap_number,
        epoch_us(min(lap_start_date)) AS began, min(lap_time_us) AS duration
    FROM feed_laps
    WHERE lap_number IS NOT NULL
    GROUP BY ALL
)
SELECT download_id, driver_code, spans.lap_number::INTEGER AS lap_number,
    feed_samples.lap_number::INTEGER AS stated_lap_number, sampled_at,
    (epoch_us(sampled_at) - began) / 1e6 AS time_seconds,
    distance, speed, throttle, brake, n_gear, rpm, drs
FROM feed_samples JOIN spans USING (download_id, driver_code)
WHERE epoch_us(sampled_at) - began BETWEEN 0 AND duration
