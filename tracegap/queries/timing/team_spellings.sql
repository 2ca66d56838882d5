SELECT team, team_key,
    first(team) OVER (PARTITION BY team_key ORDER BY lap_rows DESC, team) AS canonical_team,
    lap_rows
FROM (
    SELECT team, regexp_replace(trim(lower(nfc_normalize(team)), ' '), ' +', ' ', 'g') AS team_key,
        count(*) AS lap_rows
    FROM laps WHERE team IS NOT NULL GROUP BY ALL
)
