-- uses: segment_gaps
SELECT season, round_number, session_name, driver_code, team, total_gap_seconds, pole_driver_code,
    count(*) AS segments, max(abs(delta_change_seconds)) AS largest_swing_seconds,
    printf('R%02d', round_number) AS round_label, printf('%.3f s', total_gap_seconds) AS gap_label
FROM segment_gaps
NATURAL LEFT JOIN (
    SELECT season, round_number, session_name, min(driver_code) AS pole_driver_code
    FROM segment_gaps WHERE is_pole_sitter GROUP BY ALL
)
GROUP BY ALL
