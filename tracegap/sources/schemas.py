"""Explicit table schemas, so that no schema is inferred from whichever file is read first."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def fields(**types: DataType) -> list[StructField]:
    """Build nullable struct fields in the order given."""
    return [StructField(name, data_type) for name, data_type in types.items()]


SESSION_FIELDS = fields(season=INT, round_number=LONG, session_name=STRING)

_DRIVER_LAP_FIELDS = fields(
    driver_code=STRING,
    driver_number=STRING,
    team=STRING,
    lap_number=DOUBLE,
    stint=DOUBLE,
    track_position=DOUBLE,
)
_LAP_DETAIL_FIELDS = fields(
    lap_start_date=TIMESTAMP_NTZ,
    speed_i1=DOUBLE,
    speed_i2=DOUBLE,
    speed_fl=DOUBLE,
    speed_st=DOUBLE,
    compound=STRING,
    tyre_life=DOUBLE,
    fresh_tyre=BOOLEAN,
    is_personal_best=BOOLEAN,
    is_accurate=BOOLEAN,
    deleted=INT,
    deleted_reason=STRING,
    track_status=STRING,
)
_CAR_CHANNEL_FIELDS = fields(
    speed=DOUBLE, throttle=DOUBLE, brake=BOOLEAN, n_gear=LONG, rpm=DOUBLE, drs=LONG
)

LAPS = StructType(
    SESSION_FIELDS
    + _DRIVER_LAP_FIELDS
    + fields(
        lap_time_seconds=DOUBLE,
        sector1_time_seconds=DOUBLE,
        sector2_time_seconds=DOUBLE,
        sector3_time_seconds=DOUBLE,
        lap_start_time_seconds=DOUBLE,
    )
    + _LAP_DETAIL_FIELDS
)

TELEMETRY = StructType(
    SESSION_FIELDS
    + fields(
        driver_code=STRING, lap_number=DOUBLE, distance=DOUBLE, time_seconds=DOUBLE
    )
    + _CAR_CHANNEL_FIELDS
)

DOWNLOADS = StructType(
    fields(download_id=LONG) + SESSION_FIELDS + fields(fetched_at=TIMESTAMP_NTZ)
)

FEED_LAPS = StructType(
    fields(download_id=LONG)
    + _DRIVER_LAP_FIELDS
    + fields(
        lap_time_us=LONG,
        sector1_time_us=LONG,
        sector2_time_us=LONG,
        sector3_time_us=LONG,
        lap_start_time_us=LONG,
        pit_out_time_us=LONG,
        pit_in_time_us=LONG,
    )
    + _LAP_DETAIL_FIELDS
)

FEED_SAMPLES = StructType(
    fields(download_id=LONG, driver_code=STRING, lap_number=DOUBLE)
    + fields(sampled_at=TIMESTAMP_NTZ, distance=DOUBLE, time_us=LONG)
    + _CAR_CHANNEL_FIELDS
    + fields(pos_x=DOUBLE, pos_y=DOUBLE)
)

LAP_RULINGS = StructType(
    fields(ruling_id=LONG)
    + SESSION_FIELDS
    + fields(
        driver_code=STRING,
        lap_number=DOUBLE,
        issued_at=TIMESTAMP_NTZ,
        verdict=STRING,
        reason=STRING,
    )
)

SESSION_CALENDAR = StructType(
    fields(session_id=LONG)
    + SESSION_FIELDS
    + fields(circuit_id=LONG, starts_at=TIMESTAMP_NTZ)
)

CIRCUITS = StructType(fields(circuit_id=LONG, circuit_name=STRING, length_m=DOUBLE))

CORNERS = StructType(
    fields(corner_id=LONG, circuit_id=LONG, corner_number=INT, corner_name=STRING)
    + fields(entry_m=DOUBLE, apex_m=DOUBLE, exit_m=DOUBLE)
)

PROVIDER_FOLDERS = StructType(
    fields(folder_id=LONG)
    + SESSION_FIELDS
    + fields(laps_file=BINARY, telemetry_file=BINARY)
)

LANDED_LAPS = StructType(
    [*LAPS, *fields(pit_out_time_seconds=DOUBLE, pit_in_time_seconds=DOUBLE)]
)

EXCLUSIONS = StructType(
    SESSION_FIELDS
    + fields(
        driver_code=STRING,
        download_id=LONG,
        reason=STRING,
        lap_rows=LONG,
        best_lap_seconds=DOUBLE,
    )
)

REJECTED_IMPORTS = StructType(SESSION_FIELDS + fields(reason=STRING))

DRIVER_DIMENSION = StructType(SESSION_FIELDS + _DRIVER_LAP_FIELDS[:3])

TEST_RESULTS = StructType(
    SESSION_FIELDS
    + fields(
        relation=STRING,
        check_name=STRING,
        column_name=STRING,
        status=STRING,
        violations=LONG,
    )
)

BLOCKED_SESSIONS = StructType(
    SESSION_FIELDS + fields(status=STRING, failed_tests=ArrayType(STRING))
)

QUALITY_REPORT = StructType(
    fields(
        relation=STRING,
        check_name=STRING,
        column_name=STRING,
        violations=LONG,
        passed=BOOLEAN,
    )
)

SOURCE_REVISIONS = StructType(SESSION_FIELDS + fields(revision=STRING))

DRIVER_INDEX = StructType(
    fields(driver_code=STRING) + SESSION_FIELDS + fields(segments=LONG)
)

LAP_ASSIGNED_SAMPLES = StructType(
    fields(download_id=LONG, driver_code=STRING, lap_number=INT, stated_lap_number=INT)
    + fields(sampled_at=TIMESTAMP_NTZ, time_seconds=DOUBLE, distance=DOUBLE)
    + _CAR_CHANNEL_FIELDS
    + fields(stated_time_us=LONG, table=STRING)
)

# Stored laps record the latest ruling applied to their validity.
STORED_LAPS = StructType([*LAPS, *fields(ruling_id=LONG, ruled_at=TIMESTAMP_NTZ)])

VALIDATED_SAMPLES = StructType(
    SESSION_FIELDS
    + fields(
        driver_code=STRING, lap_number=INT, distance_m=DOUBLE, elapsed_seconds=DOUBLE
    )
    + fields(
        speed_kph=DOUBLE,
        throttle_pct=DOUBLE,
        is_braking=BOOLEAN,
        gear=LONG,
        rpm=DOUBLE,
        drs=LONG,
    )
    + fields(verdict=STRING, table=STRING)
)

GAP_FACT = StructType(
    fields(gap_id=STRING)
    + SESSION_FIELDS
    + fields(
        driver_code=STRING,
        team=STRING,
        segment_start_m=INT,
        segment_end_m=INT,
        delta_change_seconds=DOUBLE,
        cumulative_delta_seconds=DOUBLE,
        avg_speed_kph=DOUBLE,
        pole_avg_speed_kph=DOUBLE,
        speed_delta_kph=DOUBLE,
        min_speed_kph=DOUBLE,
        lap_time_seconds=DOUBLE,
        pole_lap_time_seconds=DOUBLE,
        total_gap_seconds=DOUBLE,
        is_pole_sitter=BOOLEAN,
        grid_points=LONG,
    )
)

INPUT_TABLES = {
    "laps": LAPS,
    "telemetry": TELEMETRY,
    "downloads": DOWNLOADS,
    "feed_laps": FEED_LAPS,
    "feed_samples": FEED_SAMPLES,
    "lap_rulings": LAP_RULINGS,
    "session_calendar": SESSION_CALENDAR,
    "circuits": CIRCUITS,
    "corners": CORNERS,
    "provider_folders": PROVIDER_FOLDERS,
}
