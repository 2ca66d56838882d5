-- uses: eligible_laps
SELECT season, round_number, session_name, (row_number() OVER leads)::INT AS lead_number,
    driver_code, lap_number, lap_time_seconds, set_at_seconds,
    lag(lap_time_seconds) OVER leads - lap_time_seconds AS improvement_seconds,
    lead(set_at_seconds) OVER leads - set_at_seconds AS held_seconds
FROM (
    SELECT *, lap_start_time_seconds + lap_time_seconds AS set_at_seconds
    FROM eligible_laps
    WHERE lap_start_time_seconds IS NOT NULL
    QUALIFY lap_time_seconds < coalesce(min(lap_time_seconds) OVER (
        PARTITION BY season, round_number, session_name
        ORDER BY set_at_seconds, lap_time_seconds, driver_code, lap_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 'infinity')
)
WINDOW leads AS (PARTITION BY season, round_number, session_name ORDER BY lap_time_seconds DESC)
