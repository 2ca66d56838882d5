-- uses: segment_gaps
SELECT season, team, coalesce(class, 'all') AS speed_class, count(*) AS segments,
    count(DISTINCT (round_number, session_name, driver_code)) AS driver_sessions,
    fsum(delta_change_seconds) AS loss_seconds, favg(delta_change_seconds) AS mean_loss_seconds
FROM (
    SELECT *, CASE
        WHEN pole_avg_speed_kph >= 200 THEN 'fast'
        WHEN pole_avg_speed_kph >= 120 THEN 'medium'
        WHEN pole_avg_speed_kph IS NOT NULL THEN 'slow'
        ELSE 'unknown'
    END AS class
    FROM segment_gaps WHERE team IS NOT NULL
)
GROUP BY season, team, ROLLUP (class)
