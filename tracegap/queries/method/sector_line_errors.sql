-- uses: fastest_laps, baseline_trace, delta_to_pole
WITH splits AS (
    SELECT season, round_number, session_name, driver_code, unnest([1, 2]) AS sector,
        unnest([sector1_seconds, sector1_seconds + sector2_seconds]) AS split
    FROM fastest_laps
),
lines AS (
    SELECT DISTINCT ON (season, round_number, session_name, sector)
        season, round_number, session_name, sector, grid_index, split AS pole_split,
        (pole_elapsed_seconds - split) / (pole_elapsed_seconds - earlier) AS overshoot
    FROM splits
    NATURAL JOIN (
        SELECT *, lag(pole_elapsed_seconds) OVER (
            PARTITION BY season, round_number, session_name ORDER BY grid_index
        ) AS earlier
        FROM baseline_trace
    )
    WHERE earlier < split AND split <= pole_elapsed_seconds
    ORDER BY grid_index
)
SELECT season, round_number, session_name, driver_code, sector,
    delta_to_pole_seconds - overshoot * delta_change_seconds AS interpolated_gap_seconds,
    split - pole_split AS official_gap_seconds,
    interpolated_gap_seconds - official_gap_seconds AS error_seconds
FROM delta_to_pole NATURAL JOIN lines NATURAL JOIN splits
WHERE error_seconds IS NOT NULL
