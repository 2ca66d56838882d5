SELECT download_id, driver_code, date_trunc('minute', sampled_at) AS window_start,
    count(*) AS sample_rows, count(DISTINCT sampled_at) AS distinct_instants,
    count(*) - count(distance + time_us + speed) AS incomplete_rows, max(speed) AS max_speed_kph
FROM feed_samples
WHERE driver_code IS NOT NULL AND sampled_at IS NOT NULL
GROUP BY ALL
