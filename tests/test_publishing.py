"""Atomic mart commits, the driver index, and downstream report exports."""

import hashlib

import pytest
from tests.builders import table
from tests.compare import list_data_files, collect_sorted_rows, collect_sorted_values
from tracegap.jobs import transform
from tracegap.operators.columns import conform_columns
from tracegap.queries.marts import refresh_reports
from tracegap.sources import files, schemas, task_files
from tracegap.sources.gap_csv import GapCsvFolder

CSV_HEADER = "trecho_inicio_m,trecho_fim_m,ganho_perda_s,acumulado_s,vel_minima_kph\n"


class SimulatedOutageError(Exception):
    """Raised to simulate a cluster outage."""


def fact(spark, *entrants, delta=0.5):
    """Build a gap fact DataFrame with one segment per (round, driver) pair."""
    values = ", ".join(f"({round_number}, '{code}')" for round_number, code in entrants)
    df = spark.sql(
        f"""SELECT *, 2025 AS season, 'Q' AS session_name, 0 AS segment_start_m,
            100 AS segment_end_m, {delta} AS cumulative_delta_seconds
        FROM VALUES {values} AS entrants(round_number, driver_code)"""
    )
    return conform_columns(df, schemas.GAP_FACT)


def collect_entrants(df):
    return collect_sorted_rows(df, "round_number", "driver_code")


def corrupt_files(folder):
    """Overwrite the data files with invalid Parquet so that reading any of them fails the test."""
    for file in list_data_files(folder):
        file.write_text("not Parquet")


def test_next_export_removes_reports_left_by_interrupted_export(
    spark, tmp_path, monkeypatch
):
    def write_then_fail(*args, write=task_files.for_each_path):
        write(*args)
        raise SimulatedOutageError

    folder = GapCsvFolder(spark, str(tmp_path))
    monkeypatch.setattr(task_files, "for_each_path", write_then_fail)
    with pytest.raises(SimulatedOutageError):
        folder.replace_all(fact(spark, (1, "A")))
    assert collect_sorted_values(folder.manifest(), "status") == ["unfinished"]
    monkeypatch.undo()
    folder.replace_all(fact(spark, (1, "B")))
    assert collect_entrants(folder.read()) == [(1, "B")]


def test_driver_codes_round_trip_without_filename_collisions(spark, tmp_path):
    codes = sorted(["", "a", "A", "A ", "A_20", "../x", "50%+", "é😀"])
    folder = GapCsvFolder(spark, str(tmp_path))
    folder.write(fact(spark, *[(1, code) for code in codes]))
    assert collect_sorted_values(folder.read(), "driver_code") == codes
