-- uses: segment_gaps
SELECT season, round_number, session_name, driver_code, gain.segment_start_m,
    -gain.delta_change_seconds AS gain_seconds, payback.delta_change_seconds AS payback_seconds,
    payback_seconds - gain_seconds AS net_seconds,
    least(gain.min_speed_kph, payback.min_speed_kph) AS min_speed_kph
FROM segment_gaps gain
JOIN segment_gaps payback USING (season, round_number, session_name, driver_code)
WHERE payback.segment_start_m = gain.segment_end_m
    AND gain.delta_change_seconds <= -0.02 AND payback.delta_change_seconds >= 0.02
