-- replacing: laps = laps_after_landing, telemetry = telemetry_after_landing
-- uses: segment_gaps, current_downloads
SELECT segment_gaps.*, download_id IS NOT NULL AS refreshed
FROM segment_gaps NATURAL LEFT JOIN current_downloads
