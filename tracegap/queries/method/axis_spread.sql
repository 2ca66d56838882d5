-- uses: best_trace_lengths
SELECT spread.*, max_length_m - min_length_m AS range_m,
    range_m / nullif(mean_length_m, 0) AS range_share,
    circuit_id, mean_length_m - length_m AS survey_error_m
FROM (
    SELECT season, round_number, session_name, count(*) AS traces,
        min(lap_distance_m) AS min_length_m, max(lap_distance_m) AS max_length_m,
        favg(lap_distance_m) AS mean_length_m
    FROM best_trace_lengths GROUP BY ALL
) spread
NATURAL LEFT JOIN session_calendar
NATURAL LEFT JOIN circuits
