-- uses: ingest_sessions
SELECT season, round_number, session_name, download_id, lap_rows, sample_rows,
    min(lap_time_seconds) AS best_lap_seconds
FROM ingest_sessions NATURAL JOIN land_laps
GROUP BY ALL
