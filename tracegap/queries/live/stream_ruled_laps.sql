SELECT *,
    CASE WHEN delay_seconds <= 1800 THEN 'prompt' WHEN delay_seconds > 1800 THEN 'late'
        ELSE 'unmatched' END AS status
FROM (
    SELECT ruling_id, season, round_number, session_name, driver_code,
        lap_number::INT AS lap_number, verdict, min(lap_time_seconds) AS lap_time_seconds,
        max(epoch_us(issued_at) - epoch_us(lap_start_date)) / 1e6 AS delay_seconds
    FROM lap_rulings NATURAL LEFT JOIN (FROM laps WHERE lap_start_date IS NOT NULL)
    GROUP BY ALL
)
