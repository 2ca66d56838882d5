-- uses: best_trace_lengths
SELECT season, round_number, session_name, favg(lap_distance_m) AS nominal_length_m
FROM best_trace_lengths
GROUP BY ALL
