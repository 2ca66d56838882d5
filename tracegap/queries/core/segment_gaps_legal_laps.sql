-- replacing: laps = laps_without_deleted_times
-- uses: segment_gaps
SELECT * FROM segment_gaps
