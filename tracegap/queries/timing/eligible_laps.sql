-- uses: timed_laps
SELECT * FROM timed_laps WHERE NOT is_deleted
