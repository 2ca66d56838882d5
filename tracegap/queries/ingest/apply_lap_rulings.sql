-- uses: stage_laps, deciding_rulings
SELECT season, round_number, session_name, driver_code, stage_laps.lap_number, lap_time_seconds,
    coalesce(decision = 'deleted', is_deleted) AS is_deleted,
    CASE decision WHEN 'deleted' THEN reason WHEN 'reinstated' THEN NULL ELSE deleted_reason END
        AS deleted_reason,
    ruling_id
FROM stage_laps NATURAL LEFT JOIN deciding_rulings
