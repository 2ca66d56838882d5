-- uses: segment_gaps
SELECT season, round_number, session_name, driver_code, kind,
    row_number() OVER (
        PARTITION BY season, round_number, session_name, driver_code, kind
        ORDER BY if(kind = 'worst', -1, 1) * round(delta_change_seconds, 9), segment_start_m
    )::INT AS place,
    segment_start_m, delta_change_seconds, min_speed_kph,
    printf('%+.3fs', delta_change_seconds + 0) AS change_label,
    round(min_speed_kph)::BIGINT || ' km/h' AS speed_label
FROM (SELECT *, unnest(['worst', 'best']) AS kind FROM segment_gaps)
QUALIFY place <= if(kind = 'worst', 2, 1)
