"""Builders for small test tables. Unspecified columns get a default value or are left null."""

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tracegap.plans import staging
from tracegap.plans.comparison import LapComparison
from tracegap.sources.schemas import INPUT_TABLES
from tracegap.sources.tables import Feed

SESSION = {"season": 2025, "round_number": 1, "session_name": "Q"}
BASE_TIMESTAMP = datetime(2025, 3, 15, 12)


def timestamp_at(seconds):
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def lap(driver, number, seconds, **columns):
    driver_fields = {"driver_code": driver, "driver_number": "1", "team": "Red"}
    return {
        **SESSION,
        **driver_fields,
        "lap_number": number,
        "lap_time_seconds": seconds,
        **columns,
    }


def trace(driver, number, points, **columns):
    """Build telemetry samples from (distance, time) or (distance, time, speed) tuples."""
    key = {**SESSION, "driver_code": driver, "lap_number": number}
    channels = ("distance", "time_seconds", "speed")
    return [{**key, **dict(zip(channels, point)), **columns} for point in points]


def make_constant_speed_trace(driver, number, seconds, metres=1000.0, **columns):
    """Build telemetry samples for a lap driven at constant speed."""
    points = [
        (metres * step / 4, seconds * step / 4, 3.6 * metres / seconds)
        for step in range(5)
    ]
    return trace(driver, number, points, **columns)


def make_download(download_id, fetched_seconds, **columns):
    return {
        **SESSION,
        "download_id": download_id,
        "fetched_at": timestamp_at(fetched_seconds),
        **columns,
    }


def make_feed_lap(download_id, driver, number, seconds, **columns):
    lap_time_us = None if seconds is None else round(seconds * 1e6)
    key = {"download_id": download_id, "driver_code": driver, "lap_number": number}
    return {**key, "team": "Red", "lap_time_us": lap_time_us, **columns}


def make_feed_trace(download_id, driver, number, seconds):
    return [
        {
            **sample,
            "download_id": download_id,
            "time_us": round(sample["time_seconds"] * 1e6),
        }
        for sample in make_constant_speed_trace(driver, number, seconds)
    ]


def ruling(ruling_id, driver, number, issued_seconds, verdict, **columns):
    key = {**SESSION, "driver_code": driver, "lap_number": number}
    return {
        **key,
        "ruling_id": ruling_id,
        "issued_at": timestamp_at(issued_seconds),
        "verdict": verdict,
        **columns,
    }


def make_parquet_bytes(**columns):
    """Serialise the given columns to Parquet and return the bytes."""
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink)
    return sink.getvalue().to_pybytes()


def make_provider_folder(folder_id, laps_file, telemetry_file, **columns):
    files = {"laps_file": laps_file, "telemetry_file": telemetry_file}
    return {**SESSION, "folder_id": folder_id, **files, **columns}


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def make_staged_laps(spark, rows):
    return staging.stage_laps(table(spark, "laps", rows))


def make_staged_samples(spark, rows):
    return staging.stage_samples(table(spark, "telemetry", rows))


def comparison(spark, laps, samples):
    return LapComparison(
        make_staged_laps(spark, laps), make_staged_samples(spark, samples)
    )


def feed(spark, downloads, laps, samples=()):
    return Feed(
        table(spark, "downloads", downloads),
        table(spark, "feed_laps", laps),
        table(spark, "feed_samples", samples),
    )
