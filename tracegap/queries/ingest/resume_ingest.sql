-- uses: ingest_sessions
SELECT season, round_number, session_name, download_id,
    season = max(season) OVER () AS redone, lap_rows, sample_rows
FROM ingest_sessions
