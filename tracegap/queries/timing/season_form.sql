-- uses: official_gaps
SELECT season, round_number, session_name, driver_code,
    (row_number() OVER so_far)::INT AS appearance, gap_pct,
    avg(gap_pct) OVER (so_far ROWS 4 PRECEDING) AS recent_gap_pct,
    count(*) FILTER (is_pole_sitter) OVER so_far AS poles_so_far,
    median(gap_pct) OVER (PARTITION BY season, driver_code) AS season_median_gap_pct
FROM (
    SELECT *, 100 * total_gap_seconds / pole_lap_time_seconds AS gap_pct
    FROM official_gaps WHERE pole_lap_time_seconds > 0
)
WINDOW so_far AS (PARTITION BY season, driver_code ORDER BY round_number, session_name)
