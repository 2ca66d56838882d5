-- replacing: laps = land_laps, telemetry = land_telemetry
-- uses: segment_gaps, current_downloads
SELECT season, round_number, session_name, driver_code, download_id, team, total_gap_seconds,
    count(*) AS segments, max_by(cumulative_delta_seconds, segment_start_m) AS final_delta_seconds,
    first(segment_start_m ORDER BY round(delta_change_seconds, 9) DESC, segment_start_m)
        AS worst_segment_start_m,
    max(delta_change_seconds) AS worst_change_seconds
FROM segment_gaps NATURAL JOIN current_downloads
GROUP BY ALL
