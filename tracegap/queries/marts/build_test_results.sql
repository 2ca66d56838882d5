-- uses: all_sessions, stage_telemetry, driver_dimension, segment_gaps
-- uses: check_sector_sums, check_final_delta, quality_report
WITH tested_values AS (
    SELECT 'stage_laps' AS relation, season, round_number, session_name, lap_id AS key,
        COLUMNS(['lap_id', 'driver_code', 'lap_number']) IS NULL
    FROM stage_laps
    UNION ALL BY NAME
    SELECT 'stage_telemetry' AS relation, season, round_number, session_name,
        telemetry_sample_id AS key,
        COLUMNS(['telemetry_sample_id', 'driver_code', 'distance_m', 'elapsed_seconds']) IS NULL
    FROM stage_telemetry
    UNION ALL BY NAME
    SELECT 'resample_to_grid' AS relation, season, round_number, session_name, grid_point_id AS key,
        COLUMNS([
            'grid_point_id', 'driver_code', 'grid_index', 'grid_relative_position',
            'elapsed_seconds_at_grid'
        ]) IS NULL
    FROM resample_to_grid
    UNION ALL BY NAME
    SELECT 'delta_to_pole' AS relation, season, round_number, session_name, grid_point_id AS key,
        COLUMNS(['grid_point_id', 'driver_code', 'grid_index', 'delta_to_pole_seconds']) IS NULL
    FROM delta_to_pole
    UNION ALL BY NAME
    SELECT 'driver_dimension' AS relation, season, round_number, session_name, driver_code AS key,
        COLUMNS(['driver_code', 'team']) IS NULL
    FROM driver_dimension
    UNION ALL BY NAME
    SELECT 'segment_gaps' AS relation, season, round_number, session_name, gap_id AS key,
        COLUMNS([
            'gap_id', 'driver_code', 'segment_start_m', 'delta_change_seconds',
            'cumulative_delta_seconds', 'team'
        ]) IS NULL
    FROM segment_gaps
),
offences AS (
    SELECT season, round_number, session_name, relation, 'not_null' AS check_name, column_name
    FROM (
        UNPIVOT tested_values ON COLUMNS(* EXCLUDE (relation, season, round_number, session_name, key))
        INTO NAME column_name VALUE is_null
    )
    WHERE is_null
    UNION ALL
    SELECT season, round_number, session_name, relation, check_name, column_name
    FROM tested_values JOIN quality_report USING (relation)
    WHERE check_name = 'unique'
    GROUP BY season, round_number, session_name, relation, check_name, column_name, key
    HAVING count(key) > 1
    UNION ALL
    SELECT season, round_number, session_name, 'segment_gaps', 'relationship', 'driver_code'
    FROM segment_gaps
    ANTI JOIN driver_dimension USING (season, round_number, session_name, driver_code)
    UNION ALL
    SELECT season, round_number, session_name, 'stage_laps', 'sector_sums', ''
    FROM check_sector_sums
    UNION ALL
    SELECT season, round_number, session_name, 'delta_to_pole', 'final_delta', ''
    FROM check_final_delta
),
counted AS (
    SELECT season, round_number, session_name, relation, check_name, column_name,
        count(is_offence) AS found
    FROM (SELECT * FROM all_sessions, quality_report)
    NATURAL LEFT JOIN (SELECT *, TRUE AS is_offence FROM offences)
    GROUP BY ALL
),
judged AS (
    SELECT *, list_has_any(
        list(CASE WHEN found > 0 THEN relation ELSE '' END)
            OVER (PARTITION BY season, round_number, session_name),
        CASE relation
            WHEN 'driver_dimension' THEN ['stage_laps']
            WHEN 'resample_to_grid' THEN ['stage_laps', 'stage_telemetry']
            WHEN 'delta_to_pole' THEN ['stage_laps', 'stage_telemetry', 'resample_to_grid']
            WHEN 'segment_gaps' THEN [
                'stage_laps', 'stage_telemetry', 'resample_to_grid', 'delta_to_pole',
                'driver_dimension'
            ]
            ELSE []
        END
    ) AS is_stopped
    FROM counted
)
SELECT season, round_number, session_name, relation, check_name, column_name,
    CASE WHEN is_stopped THEN 'skipped' WHEN found = 0 THEN 'passed' ELSE 'failed' END AS status,
    CASE WHEN NOT is_stopped THEN found END AS violations
FROM judged
