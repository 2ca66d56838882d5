SELECT DISTINCT ON (season, round_number, session_name, driver_code, lap_number)
    *, lower(trim(verdict, ' ')) AS decision
FROM lap_rulings
WHERE decision IN ('deleted', 'reinstated')
ORDER BY issued_at DESC, ruling_id DESC
