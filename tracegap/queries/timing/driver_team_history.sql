-- uses: team_spellings
WITH numbered AS (
    SELECT season, round_number, session_name, driver_code, min(canonical_team) AS team,
        row_number() OVER (PARTITION BY driver_code ORDER BY season, round_number, session_name)
            AS n
    FROM laps JOIN team_spellings USING (team)
    WHERE driver_code IS NOT NULL
    GROUP BY season, round_number, session_name, driver_code
),
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY driver_code, team ORDER BY n) AS island
    FROM numbered
)
SELECT driver_code, (row_number() OVER spells)::INT AS spell_number, team,
    min_by(season, n) AS from_season, min_by(round_number, n) AS from_round,
    min_by(session_name, n) AS from_session,
    max_by(season, n) AS to_season, max_by(round_number, n) AS to_round,
    max_by(session_name, n) AS to_session,
    count(*) AS sessions, lead(team) OVER spells IS NULL AS is_current
FROM islands
GROUP BY driver_code, team, island
WINDOW spells AS (PARTITION BY driver_code ORDER BY min(n))
