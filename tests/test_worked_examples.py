"""Query tests on synthetic tables small enough to calculate every expected value by hand."""

from concurrent.futures import ThreadPoolExecutor
from math import sqrt
from typing import NamedTuple

import pytest

from tests import worked_session as worked
from tests.builders import (
    SESSION,
    timestamp_at,
    make_download,
    make_feed_lap,
    lap,
    ruling,
    make_constant_speed_trace,
    trace,
    write_tables,
)
from tests.compare import collect_sorted_rows
from tracegap.queries.catalog import get_all_queries


def make_sector_times(*times):
    return {f"sector{n}_time_seconds": time for n, time in enumerate(times, start=1)}


def make_calendar_row(session_id, **overrides):
    return {
        **SESSION,
        "session_id": session_id,
        "circuit_id": 1,
        "starts_at": timestamp_at(session_id),
        **overrides,
    }


def make_corner_rows(*corners):
    column_names = ("corner_id", "corner_number", "entry_m", "apex_m", "exit_m")
    return [
        dict(zip(column_names, (n, n, *distances_m)), circuit_id=1)
        for n, distances_m in enumerate(corners, 1)
    ]


def stopwatch_tables():
    """Build lap timing tables.

    A and C tie. B's faster lap and D's only lap are deleted. E sets no time.
    """
    return {
        "laps": [
            lap(
                "A", 1, 61.0, **make_sector_times(20, 20, 21), lap_start_time_seconds=0
            ),
            *[
                lap(
                    "A",
                    2,
                    60.0,
                    **make_sector_times(20.5, 19.5, 20),
                    lap_start_time_seconds=100,
                )
            ]
            * 2,
            lap("A", 3, None, **make_sector_times(19), team="Blue"),
            lap(
                "B",
                1,
                59.0,
                **make_sector_times(19, 20, 20),
                lap_start_time_seconds=10,
                deleted=1,
            ),
            lap(
                "B",
                2,
                62.0,
                **make_sector_times(21, None, 20),
                lap_start_time_seconds=120,
            ),
            lap(
                "C",
                1,
                60.0,
                **make_sector_times(20, 20, 20),
                lap_start_time_seconds=110,
                team=None,
            ),
            lap("D", 1, 63.0, deleted=1),
            lap("E", 1, None),
            lap(None, 1, 50.0, lap_start_time_seconds=0),
        ],
        "lap_rulings": [ruling(1, "A", 2, 0, "deleted")],
        "downloads": [make_download(1, 0)],
        "feed_laps": [
            *[
                make_feed_lap(1, "A", n, time)
                for n, time in enumerate([61, 60.000001, 65], 1)
            ],
            *[
                make_feed_lap(1, *row)
                for row in [("B", 1, 59), ("B", 2, 62), ("C", 1, 60)]
            ],
            *[make_feed_lap(1, *row) for row in [("E", 1, None), ("F", 1, 70)]],
        ],
    }


def season_tables():
    """Build laps where P always takes 100 s, so X's gaps in seconds equal its percentage gaps."""
    lap_times = {
        (2025, n): time for n, time in enumerate([100, 102, 104, 101, 103, 110], 1)
    }
    return {
        "laps": [
            lap(driver_code, 1, seconds, season=season, round_number=round_number)
            for (season, round_number), time in {**lap_times, (2026, 1): 105}.items()
            for driver_code, seconds in (("P", 100), ("X", time))
        ]
    }


def channel_tables():
    """Build tables with telemetry edge cases.

    A's first lap has a duplicate sample, a decrease in distance and null channels. B's best lap
    has no trace.
    """
    channels = (
        "distance",
        "time_seconds",
        "speed",
        "throttle",
        "brake",
        "n_gear",
        "rpm",
        "drs",
    )
    readings = [
        (0, 0, 36, 100, False, 1, 1000, 0),
        *[(20, 1, 72, 98.9, True, 2, 2000, 10)] * 2,
        (15, 2, None, None, None, None, None, None),
        (None, 2.5, 500, 0, False, 8, 0, 0),
        (60, 3, 108, 99, True, 2, 3000, 8),
        (80, 4, 72, 100, False, 3, 4000, 9),
        (100, 5, None, 0, True, 3, 5000, 12),
    ]
    lap_key = {**SESSION, "driver_code": "A", "lap_number": 1}
    return {
        "laps": [
            lap("A", 1, 5.0),
            lap("A", 2, 6.0),
            lap("B", 1, 4.0),
            lap("B", 2, 7.0),
        ],
        "telemetry": [
            *[
                {**lap_key, **dict(zip(channels, reading))}
                for reading in reversed(readings)
            ],
            *trace("A", 2, [(0, 0)]),
            *trace("B", 2, [(0, 0), (50, 6.99)]),
        ],
        "session_calendar": [make_calendar_row(1)],
        "corners": make_corner_rows(
            (0, 17, 30), (0, 20, 30), (0, None, 30), (-9, -1, 30)
        ),
    }


def make_lap_with_losses(
    driver_code,
    lap_number,
    segment_losses,
    speed_deficit_kph,
    brakes_at=(),
    **overrides,
):
    """Build telemetry for a 500 m lap that takes 10 s plus the sum of ``segment_losses``.

    At this length, grid points are one metre apart. Each 100 m segment's loss accumulates linearly
    from its 10th to its 60th metre. Segment speeds are 100, 120, 200, null and 250 km/h, minus
    ``speed_deficit_kph``.
    """
    samples = []
    for distance_m in range(0, 501, 5):
        accrued_losses = [
            loss * min(max(distance_m - 100 * n - 10, 0), 50) / 50
            for n, loss in enumerate(segment_losses)
        ]
        speed = [100, 120, 200, None, 250, 250][distance_m // 100]
        point = (
            distance_m,
            distance_m / 50 + sum(accrued_losses),
            speed and speed - speed_deficit_kph,
        )
        samples += trace(
            driver_code, lap_number, [point], brake=distance_m in brakes_at, **overrides
        )
    return samples


def field_tables():
    """Build tables where A takes pole ahead of teammates B and C.

    B was the only driver at the same circuit in the previous season.
    """
    return {
        "laps": [
            lap("A", 1, 10.0, **make_sector_times(2, 4, 4)),
            lap("B", 1, 10.5, **make_sector_times(1.9, 4.35, 4.25), team="Blue"),
            lap("C", 1, 11.0, team="Blue"),
            lap("B", 1, 10.5, season=2024),
        ],
        "telemetry": [
            *make_lap_with_losses("A", 1, [], 0, brakes_at=(100, 110, 400)),
            *make_lap_with_losses("A", 2, [1], 50),
            *make_lap_with_losses(
                "B", 1, [-0.1, 0.3, 0, 0.1, 0.2], 10, brakes_at=(105, 200, 395)
            ),
            *make_lap_with_losses("C", 1, [0.2] * 5, 20),
            *make_lap_with_losses("B", 1, [0.5], 5, season=2024),
        ],
        "session_calendar": [make_calendar_row(1, season=2024), make_calendar_row(2)],
        "corners": make_corner_rows(
            (5.5, 30.5, 130.5),
            (120.5, None, 200),
            (300, 350.5, 400),
            (400, 450.5, 600),
            (700, 750, 800),
        ),
    }


def steady_tables():
    """Build constant-speed laps where B loses 0.01 s per metre."""
    return {
        "laps": [lap("A", 1, 10.0), lap("B", 1, 15.0)],
        "telemetry": make_constant_speed_trace("A", 1, 10.0, 500)
        + make_constant_speed_trace("B", 1, 15.0, 500),
    }


def length_tables():
    """Build 180, 200 and 220 m laps on a 210 m circuit, and a zero-length trace on an unknown one."""
    return {
        "laps": [*worked.laps(), lap("A", 1, 10.0, round_number=2)],
        "telemetry": worked.samples() + trace("A", 1, [(0, 0)], round_number=2),
        "session_calendar": [make_calendar_row(1)],
        "circuits": [{"circuit_id": 1, "length_m": 210}],
    }


class QueryCase(NamedTuple):
    """A query's expected sorted rows after applying ``where`` and dropping the session key."""

    rows: list[tuple]
    where: str = "true"


DRIVER_B_2025_FILTER = "driver_code = 'B' and season = 2025"
FIRST_LAP_FILTER = "driver_code = 'A' and lap_number = 1"

EXAMPLES = {
    stopwatch_tables: {
        "official_gaps": QueryCase(
            [
                ("A", "Blue", 60, 59, 1, False, 2),
                ("B", "Red", 59, 59, 0, True, 1),
                ("C", None, 60, 59, 1, False, 2),
                ("D", "Red", 63, 59, 4, False, 4),
            ]
        ),
        "deleted_best_laps": QueryCase(
            [("B", 1, 59, 62, 3, True), ("D", 1, 63, None, None, False)]
        ),
        "sector_gaps": QueryCase(
            [
                ("A", 60, 0, 0, 0, 58.5, 1.5),
                ("B", 59, -1.5, 0.5, 0, None, None),
                ("C", 60, -0.5, 0.5, 0, 60, 0),
                ("D", 63, None, None, None, None, None),
            ]
        ),
        "provisional_poles": QueryCase(
            [(1, "A", 1, 61, 61, None, 99), (2, "A", 2, 60, 160, 1, None)]
        ),
        "pole_changes_after_rulings": QueryCase([("A", 60, "C", 60)]),
        "download_changes": QueryCase(
            [
                ("A", 2, "changed", 60, 60.000001, False, False),
                ("A", 3, "changed", None, 65, False, False),
                ("B", 1, "changed", 59, 59, True, False),
                ("D", 1, "removed", 63, None, True, None),
                ("F", 1, "added", None, 70, None, False),
            ]
        ),
    },
    season_tables: {
        "season_form": QueryCase(
            [
                ("X", 1, 0, 0, 1, 2.5),
                ("X", 1, 5, 5, 0, 5),
                ("X", 2, 2, 1, 1, 2.5),
                ("X", 3, 4, 2, 1, 2.5),
                ("X", 4, 1, 1.75, 1, 2.5),
                ("X", 5, 3, 2, 1, 2.5),
                ("X", 6, 10, 4, 1, 2.5),
            ],
            "driver_code = 'X'",
        ),
    },
    channel_tables: {
        "normalize_traces": QueryCase(
            [
                ("A", 1, 1, 0, 0, 36, 100, 0, 0.2, 1, True),
                ("A", 1, 2, 20, 1, 72, 100, 0.2, 0.2, 1, True),
                ("A", 1, 3, 20, 1, 72, 100, 0.2, 0.15, 2, True),
                ("A", 1, 4, 15, 2, None, 100, 0.15, 0.6, 3, True),
                ("A", 1, 5, 60, 3, 108, 100, 0.6, 0.8, 4, True),
                ("A", 1, 6, 80, 4, 72, 100, 0.8, 1, 5, True),
                ("A", 1, 7, 100, 5, None, 100, 1, None, None, True),
                ("A", 2, 1, 0, 0, None, 0, None, None, None, False),
                ("B", 2, 1, 0, 0, None, 50, 0, 1, 6.99, False),
                ("B", 2, 2, 50, 6.99, None, 50, 1, None, None, False),
            ]
        ),
        "best_lap_samples": QueryCase(
            [
                ("A", 1, 0, 0, 36, 100, False, 1, 1000, 0),
                ("A", 1, 15, 2, None, None, None, None, None, None),
                *[("A", 1, 20, 1, 72, 98.9, True, 2, 2000, 10)] * 2,
            ],
            "elapsed_seconds < 3",
        ),
        "sampling_profile": QueryCase(
            [
                ("A", 1, 7, 100 / 6, 45, 5 / 6, 1, 1, 1),
                ("A", 2, 1, None, None, None, None, 0, 0),
                ("B", 2, 2, 50, 50, 6.99, 6.99, 0, 0),
            ]
        ),
        "distance_from_speed": QueryCase([("A", 1, 5, 90, 80, -10, 10)]),
        "braking_zones": QueryCase(
            [("A", 1, 1, 3, 20, 60, 2, 72, 72), ("A", 1, 2, 1, 100, 100, 0, None, None)]
        ),
        "lap_control_usage": QueryCase(
            [
                ("A", 1, 5, 0.75, 0.5, 0.25, 2500, 2),
                ("A", 2, 0, None, None, None, None, 0),
                ("B", 2, 6.99, None, None, None, None, 0),
            ]
        ),
        "trace_coverage": QueryCase(
            [
                ("A", 1, 5, 5, 0, True),
                ("A", 2, 0, 6, -6, False),
                ("B", 2, 6.99, 7, -0.01, True),
            ]
        ),
        "asof_apex_samples": QueryCase(
            [
                ("A", 1, 1, 17, 15, 2, None, None, None),
                ("A", 1, 2, 20, 20, 1, 72, 98.9, 2),
                ("A", 1, 3, None, None, None, None, None, None),
                ("A", 1, 4, -1, None, None, None, None, None),
            ],
            FIRST_LAP_FILTER,
        ),
    },
    field_tables: {
        "baseline_trace": QueryCase(
            [
                ("A", 0, 0, 100),
                ("A", 27, 0.54, 100),
                ("A", 300, 6, None),
                ("A", 500, 10, 250),
            ],
            "season = 2025 and grid_index in (0, 27, 300, 500)",
        ),
        "hold_error": QueryCase(
            [("A", 501, 0.08, 20 / 501, sqrt(1.2 / 501))], "driver_code = 'A'"
        ),
        "corner_gaps": QueryCase(
            [
                ("B", 1, 1, 1, None, 125, 0.02, 0.02, 90, 100),
                ("B", 2, 1, 2, None, 79, 0.24, 0.2, 110, 120),
                ("B", 3, 1, 3, None, 100, 0.1, 0.3, None, None),
                ("B", 4, 1, 4, None, 101, 0.2, 0.5, 240, 250),
            ],
            DRIVER_B_2025_FILTER,
        ),
        "corner_phase_gaps": QueryCase(
            [
                ("B", 1, 1, 1, None, -0.04, 0.06),
                ("B", 3, 1, 3, None, 0.08, 0.02),
                ("B", 4, 1, 4, None, 0.16, 0.04),
            ],
            DRIVER_B_2025_FILTER,
        ),
        "recurring_corner_losses": QueryCase(
            [
                *[
                    ("A", 1, number, number, number, None, 1, 0, 0, None)
                    for number in (1, 2, 3)
                ],
                ("B", 1, 1, 2, 2, None, 2, 1, 0.12, 0.24 / sqrt(2)),
                ("B", 1, 2, 4, 4, None, 2, 1, 0.1, 0.2 / sqrt(2)),
                ("B", 1, 3, 3, 3, None, 2, 1, 0.05, 0.1 / sqrt(2)),
            ],
            "driver_code < 'C'",
        ),
        "braking_points_to_pole": QueryCase(
            [
                ("B", 1, 0.21, 1, 5, -10),
                ("B", 2, 0.4, None, None, None),
                ("B", 3, 0.79, 3, -5, None),
            ]
        ),
        "teammate_segment_gaps": QueryCase(
            [
                ("C", "Blue", "B", 0, 0.3, 0.3, -10, 100),
                ("C", "Blue", "B", 100, -0.1, 0.2, -10, 100),
                ("C", "Blue", "B", 200, 0.2, 0.4, -10, 100),
                ("C", "Blue", "B", 300, 0.1, 0.5, None, 100),
                ("C", "Blue", "B", 400, 0, 0.5, -10, 100),
                ("C", "Blue", "B", 500, 0, 0.5, -10, 1),
            ]
        ),
        "all_lap_segment_gaps": QueryCase(
            [
                ("A", 1, True, 0, 0, 0, 100, 100),
                ("A", 1, True, 500, 0, 0, 250, 1),
                ("A", 2, False, 0, 1, 1, 50, 100),
                ("A", 2, False, 500, 0, 1, 200, 1),
            ],
            "driver_code = 'A' and segment_start_m in (0, 500)",
        ),
        "pole_to_previous_pole": QueryCase(
            [
                (0, 1, 1, "A", "B", 0, 5),
                (35, 1, 1, "A", "B", -0.25, 5),
                (300, 1, 1, "A", "B", -0.5, None),
            ],
            "grid_index in (0, 35, 300)",
        ),
        "ideal_lap": QueryCase(
            [
                (1, 3, "B", 0.38, 0.4, 9.9),
                (2, 3, "B", 0.36, 0.4, 9.9),
                (3, 3, "B", 0.36, 0.4, 9.9),
                (4, 3, "A", 0.4, 0.4, 9.9),
            ],
            "season = 2025 and minisector <= 4",
        ),
        "lap_turning_point": QueryCase(
            [
                ("A", 0, None, 0, None, None, None),
                ("B", 1, 0.1, 1, 100, 0.3, 110),
                ("C", 0, None, 0, None, None, None),
            ],
            "season = 2025",
        ),
        "gain_then_payback": QueryCase([("B", 0, 0.1, 0.3, 0.2, 90)]),
        "loss_stretches": QueryCase(
            [
                ("B", 100, 200, 1, 0.3, 110, 1),
                ("B", 300, 500, 2, 0.3, 240, 2),
                ("C", 0, 500, 5, 1, 80, 1),
            ]
        ),
        "team_loss_by_speed_class": QueryCase(
            [
                ("Blue", "all", 12, 2, 1.5, 0.125),
                ("Blue", "fast", 6, 2, 0.6, 0.1),
                ("Blue", "medium", 2, 2, 0.5, 0.25),
                ("Blue", "slow", 2, 2, 0.1, 0.05),
                ("Blue", "unknown", 2, 2, 0.3, 0.15),
            ],
            "team = 'Blue'",
        ),
        "sector_line_errors": QueryCase(
            [("B", 1, -0.1, -0.1, 0), ("B", 2, 0.2, 0.25, -0.05)], "driver_code > 'A'"
        ),
        "driver_summary": QueryCase(
            [
                ("A", "Red", 0, "A", 6, 0, "R01", "0.000 s"),
                ("B", "Blue", 0.5, "A", 6, 0.3, "R01", "0.500 s"),
                ("C", "Blue", 1, "A", 6, 0.2, "R01", "1.000 s"),
            ],
            "season = 2025",
        ),
        "extreme_segments": QueryCase(
            [
                ("B", "best", 1, 0, -0.1, 90, "-0.100s", "90 km/h"),
                ("B", "worst", 1, 100, 0.3, 110, "+0.300s", "110 km/h"),
                ("B", "worst", 2, 400, 0.2, 240, "+0.200s", "240 km/h"),
                ("C", "worst", 1, 0, 0.2, 80, "+0.200s", "80 km/h"),
                ("C", "worst", 2, 100, 0.2, 100, "+0.200s", "100 km/h"),
            ],
            f"{DRIVER_B_2025_FILTER} or driver_code = 'C' and kind = 'worst'",
        ),
    },
    steady_tables: {
        # The gap changes by 0.99 s and 0.01 s in the first and last segments, compared with 0.95 s
        # and 0.05 s on a 100-step grid.
        "grid_resolution_error": QueryCase(
            [(100, 12, 0, 0.08 / 12, 0.04), (5000, 12, 0, 0.018 / 12, 0.009)]
        ),
    },
    length_tables: {
        "axis_spread": QueryCase(
            [(1, 0, 0, 0, 0, None, None, None), (3, 180, 220, 200, 40, 0.2, 1, -10)]
        ),
    },
}
CASES = {name: case for cases in EXAMPLES.values() for name, case in cases.items()}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future with the rows of each selected query, keyed by query name.

    Queries run concurrently because small Spark jobs spend most of their time waiting.
    """

    def run_query(name, data_dir):
        return collect_sorted_rows(
            get_all_queries()[name](spark, data_dir)
            .where(CASES[name].where)
            .drop(*SESSION)
        )

    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_queries = {item.callspec.params["name"] for item in test_items}
    futures = {}
    with ThreadPoolExecutor(max_workers=6) as pool:
        for build_tables, cases in EXAMPLES.items():
            data_dir = write_tables(tmp_path_factory.mktemp("worked"), **build_tables())
            futures |= {
                name: pool.submit(run_query, name, data_dir)
                for name in cases
                if name in selected_queries
            }
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(name, results):
    assert results[name].result() == [
        pytest.approx(row, abs=1e-9) for row in CASES[name].rows
    ]
