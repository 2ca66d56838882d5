SELECT DISTINCT ON (1, 2, 3)
    season, round_number, coalesce(session_name, 'Q') AS session_name, download_id
FROM downloads SEMI JOIN feed_laps USING (download_id)
ORDER BY fetched_at DESC, download_id DESC
