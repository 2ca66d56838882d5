"""Check approximate queries and fingerprints against exact results."""

import numpy as np
import pytest

from tests.compare import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    run_reference_query,
)
from tracegap.plans import archive
from tracegap.queries import ingest, traces
from tracegap.sources.schemas import INPUT_TABLES
from tracegap.sources.session_table import SessionTable
from tracegap.sources.tables import read_table


def test_speed_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT circuit_id, 100 * floor(distance / 100), list(speed ORDER BY speed) AS speeds
        FROM telemetry NATURAL JOIN session_calendar
        WHERE speed IS NOT NULL AND distance >= 0 AND circuit_id IS NOT NULL
        GROUP BY ALL ORDER BY 1, 2""",
    ).to_pydict()
    estimates = collect_sorted_rows(traces.approx_speed_envelope(spark, data_dir))
    for (_, _, count, *quantiles), speeds in zip(
        estimates, exact["speeds"], strict=True
    ):
        assert count == len(speeds)
        for probability, speed in zip((0.1, 0.5, 0.9), quantiles):
            ranks = np.flatnonzero(np.array(speeds) == speed) + 1
            assert np.abs(ranks - probability * count).min() <= 0.01 * count + 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT coalesce(season::TEXT, 'all'), count(*), count(DISTINCT session),
            count(DISTINCT driver_code), count(DISTINCT session || driver_code || '/' || lap_number)
        FROM (SELECT *, (season, round_number, session_name)::TEXT AS session FROM telemetry)
        GROUP BY ROLLUP (season) ORDER BY 1""",
    )
    estimates = collect_sorted_rows(traces.approx_archive_counts(spark, data_dir))
    for estimate, expected in zip(
        estimates, zip(*exact.to_pydict().values()), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_simplified_traces_reconstruct_distances_within_two_metres(spark, data_dir):
    lap_key = ["season", "round_number", "session_name", "driver_code", "lap_number"]
    points = run_reference_query(data_dir, "trace_samples").to_pandas()
    simplified_by_lap = traces.thin_traces(spark, data_dir).toPandas().groupby(lap_key)
    assert simplified_by_lap.ngroups == points.groupby(lap_key).ngroups
    for key, trace in points.groupby(lap_key):
        distances = trace.groupby("elapsed_seconds").distance_m.max()
        simplified = (
            simplified_by_lap.get_group(key).set_index("elapsed_seconds").sort_index()
        )
        interpolated = np.interp(
            distances.index, simplified.index, simplified.distance_m, np.inf, np.inf
        )
        assert np.abs(interpolated - distances).max() <= 2 + 1e-9
        assert set(simplified.trace_points) == {len(distances)}


def test_fingerprints_identify_duplicate_downloads(spark, data_dir):
    actual = ingest.content_fingerprint(spark, data_dir).drop("fingerprint")
    assert_same_rows(actual.toArrow(), run_reference_query(data_dir, "equal_downloads"))


def test_session_fingerprints_are_stable_across_storage_round_trip(
    spark, data_dir, tmp_path
):
    originals, copies = [], []
    for name in ("laps", "telemetry"):
        session_table = SessionTable(spark, str(tmp_path / name), INPUT_TABLES[name])
        originals.append(read_table(spark, data_dir, name))
        session_table.write(originals[-1])
        copies.append(session_table.read())
    before = collect_sorted_rows(archive.compute_session_fingerprints(*originals))
    assert before == collect_sorted_rows(archive.compute_session_fingerprints(*copies))
    assert len({row[-1] for row in before}) == len(before)
