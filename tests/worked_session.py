"""A synthetic session small enough to calculate by hand on a four-step grid.

AAA takes pole. BBB's telemetry overestimates distance, and the car stops exactly on a grid point.
CCC's telemetry underestimates distance and starts late. DDD sets no time. The mean lap length is
200 m.
"""

from tests.builders import lap, trace

LAP_TIMES = [
    ("AAA", 1, 10.0),
    ("AAA", 2, 10.8),
    ("BBB", 1, 11.0),
    ("CCC", 1, 10.5),
    ("DDD", 1, None),
]
TRACE_POINTS = {
    "AAA": [(0, 0, 100), (100, 4, 200), (200, 10, 150)],
    "BBB": [(0, 0, 90), (55, 2.5, 110), (55, 3, 0), (165, 8, 180), (220, 11, 160)],
    "CCC": [(18, 1, 120), (90, 5, 130), (180, 10.5, 140)],
}


def laps(**overrides):
    def make_sector_times(lap_time):
        times = (3.0, 3.0, lap_time and lap_time - 6)
        return {
            f"sector{n}_time_seconds": time for n, time in enumerate(times, start=1)
        }

    return [lap(*row, **make_sector_times(row[2]), **overrides) for row in LAP_TIMES]


def samples(**overrides):
    return [
        row
        for driver_code, points in TRACE_POINTS.items()
        for row in trace(driver_code, 1, points, **overrides)
    ]


def override_first_lap(rows, driver_code, **overrides):
    """Return the rows with column overrides applied to the given driver's first lap."""
    return [
        (
            {**row, **overrides}
            if (row["driver_code"], row["lap_number"]) == (driver_code, 1)
            else row
        )
        for row in rows
    ]
