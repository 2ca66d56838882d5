SELECT
    season || '-' || printf('%02d', round_number) || '-' || session_name
        || '-' || driver_code || '-' || lap_number::INT AS lap_id,
    season, round_number, session_name, driver_code, driver_number, team,
    lap_number::INT AS lap_number, stint::INT AS stint, track_position::INT AS position,
    lap_time_seconds,
    sector1_time_seconds AS sector1_seconds,
    sector2_time_seconds AS sector2_seconds,
    sector3_time_seconds AS sector3_seconds,
    lap_start_time_seconds, lap_start_date,
    speed_i1 AS speed_i1_kph, speed_i2 AS speed_i2_kph,
    speed_fl AS speed_fl_kph, speed_st AS speed_st_kph,
    compound, tyre_life::INT AS tyre_life_laps, fresh_tyre AS is_fresh_tyre,
    is_personal_best, is_accurate, (deleted <> 0) IS TRUE AS is_deleted,
    deleted_reason, track_status
FROM laps
