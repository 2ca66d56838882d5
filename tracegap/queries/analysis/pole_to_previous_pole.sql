-- uses: baseline_trace
WITH dated AS (
    SELECT * FROM session_calendar
    SEMI JOIN baseline_trace USING (season, round_number, session_name)
),
succession AS (
    SELECT DISTINCT ON (later.session_id)
        later.session_id, earlier.session_id AS previous_session_id
    FROM dated later JOIN dated earlier USING (circuit_id)
    WHERE earlier.starts_at < later.starts_at
    ORDER BY earlier.starts_at DESC, earlier.session_id DESC
),
poles AS (SELECT * FROM baseline_trace NATURAL JOIN dated)
SELECT own.season, own.round_number, own.session_name, own.grid_index, own.circuit_id,
    previous_session_id, own.driver_code, previous.driver_code AS previous_driver_code,
    own.pole_elapsed_seconds - previous.pole_elapsed_seconds AS delta_seconds,
    own.pole_speed_kph - previous.pole_speed_kph AS speed_delta_kph
FROM poles own
JOIN succession USING (session_id)
JOIN poles previous
    ON previous.session_id = previous_session_id AND previous.grid_index = own.grid_index
