-- uses: segment_gaps
SELECT season, round_number, session_name, driver_code,
    segment_start_m AS trecho_inicio_m, segment_end_m AS trecho_fim_m,
    round(delta_change_seconds, 4) AS ganho_perda_s,
    round(cumulative_delta_seconds, 4) AS acumulado_s,
    round(min_speed_kph, 1) AS vel_minima_kph
FROM segment_gaps
