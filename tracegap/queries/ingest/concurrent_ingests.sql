-- uses: ingest_sessions, ingest_exclusions
WITH left_out AS (
    SELECT season, round_number, session_name, count(*) AS drivers
    FROM ingest_exclusions
    GROUP BY ALL
)
SELECT season, round_number, session_name,
    CASE WHEN round_number % 2 = 0 THEN 'even' ELSE 'odd' END AS writer,
    download_id, lap_rows, sample_rows, coalesce(drivers, 0) AS left_out_drivers
FROM ingest_sessions NATURAL LEFT JOIN left_out
