"""Synthetic input tables covering every edge case that their schemas allow.

Values are drawn from short lists, so ties, duplicates, conflicts and samples that fall exactly on
a grid point are common. Names are chosen to stress path escaping and type inference.
"""

import random

from tests.builders import (
    timestamp_at,
    make_parquet_bytes,
    make_provider_folder,
    write_tables,
)

SESSIONS = [
    dict(zip(("season", "round_number", "session_name"), key))
    for key in [
        (2021, 0, "Q"),
        (2021, 1, "Q"),
        (2021, 1, "007"),
        (2022, 1, "a/b=c%, {d}*"),
        (2022, 10, ""),
        (2022, 123, "Sprint Q "),
        (2023, 2, "Q"),
        (2023, 3, "Q"),
        (2023, 4, "SQ"),
    ]
]
CODES = ["ZAV1", "zav1", "ZAV1 ", "", "É/1+", "007", "B", None]
TEAMS = [
    "Équipe Bleue",
    "E\u0301quipe Bleue",
    " ÉQUIPE  BLEUE",
    "Red",
    "Red",
    "Red",
    "",
    None,
]
LAP_TIMES = [60.0, 60.0, 60.25, 61.5, 63.0, 64.125, None, None]
CORNER_POSITIONS = [
    (0, 0, 150),
    (100, 250, 300),
    (400, None, 500),
    (600, 650, 600),
    (900, 1000, 10_000),
]
VERDICTS = ["deleted", " Deleted ", "REINSTATED", "noted", "\tdeleted", None]


def write_edge_case_tables(folder, seed=1):
    write_tables(folder, **_EdgeCaseGenerator(seed).tables())


def write_empty_tables(folder):
    write_tables(folder)


class _EdgeCaseGenerator(random.Random):
    def tables(self):
        laps, telemetry = [], []
        for index, session in enumerate(SESSIONS[:-1]):
            session_laps, session_samples = self.session(tidy=index == 1)
            laps += [{**row, **session} for row in session_laps if index != 7]
            telemetry += [{**row, **session} for row in session_samples if index != 6]
        return {
            "laps": self.sample(laps, len(laps)),
            "telemetry": self.sample(telemetry, len(telemetry)),
            **self.provider_tables(),
            "lap_rulings": self.with_repeats(
                [self.ruling(index) for index in range(120)]
            ),
            "session_calendar": [
                {
                    **session,
                    "session_id": 100 - index,
                    "circuit_id": self.choice([1, 1, 1, 1, 2, 9, None]),
                    "starts_at": self.maybe(timestamp_at(86_400 * self.randrange(4))),
                }
                for index, session in enumerate(SESSIONS)
                if index != 2
            ],
            "provider_folders": [
                make_provider_folder(
                    index, make_parquet_bytes(Driver=CODES[:index]), None, **session
                )
                for index, session in enumerate(SESSIONS[:5])
            ],
            "circuits": [
                {"circuit_id": 1, "circuit_name": "Ring", "length_m": 1000.0},
                {"circuit_id": 2, "circuit_name": "Park", "length_m": None},
            ],
            "corners": [
                {
                    "corner_id": 10 - index,
                    "circuit_id": 1,
                    "corner_number": index + 1,
                    **dict(zip(("entry_m", "apex_m", "exit_m"), positions)),
                }
                for index, positions in enumerate(CORNER_POSITIONS)
            ],
        }

    def maybe(self, value, null_rate=0.08):
        return None if self.random() < null_rate else value

    def with_repeats(self, rows):
        return rows + [row for row in rows if self.random() < 0.1]

    def session(self, tidy=False):
        """Generate one session's laps and samples. With ``tidy``, the data passes every check."""
        if tidy:
            lap_times = {"ZAV1": 61.5, "B": 60.0, "007": 63.0}
            laps = [
                {
                    "driver_code": code,
                    "team": "Red",
                    "lap_number": 1,
                    "lap_time_seconds": seconds,
                }
                for code, seconds in lap_times.items()
            ]
            return laps, [
                row for lap in laps for row in self.trace(lap, 1000, faults=0)
            ]

        laps, samples = [], []
        for code in CODES:
            for lap_number in self.choices(
                [1, 2, 3, 4, 5, None], k=self.randrange(1, 5)
            ):
                lap = self.lap(code, lap_number)
                laps += [lap] * (self.random() < 0.93)
                if self.random() < 0.9:
                    length = self.choice(
                        [1000, 1000, 1000, 1008, 990, 1013, 997, 0, -40]
                    )
                    samples += self.trace(lap, length, self.choice([0, 0, 0.1]))
        return self.with_repeats(laps), self.with_repeats(samples)

    def lap(self, code, number):
        seconds = self.choice(LAP_TIMES)
        start = 150 * self.randrange(8)
        return {
            "driver_code": code,
            "driver_number": self.maybe("7"),
            "team": self.choice(TEAMS),
            "lap_number": number,
            "lap_time_seconds": seconds,
            "sector1_time_seconds": self.maybe(self.choice([20.0, 20.04, 20.5])),
            "sector2_time_seconds": self.maybe(20.0),
            "sector3_time_seconds": self.maybe((seconds or 70.0) - 40),
            "lap_start_time_seconds": self.maybe(start),
            "lap_start_date": self.maybe(timestamp_at(start)),
            "compound": self.choice(["SOFT", "MEDIUM", "HARD", "WET", None]),
            "tyre_life": self.maybe(self.randrange(1, 6)),
            "is_accurate": self.maybe(True),
            "deleted": self.choice([None, None, None, 0, 0, 0, 1, -2]),
            "deleted_reason": self.choice([None, "", 'said "off"\nat turn 4']),
        }

    def trace(self, lap, length, faults):
        seconds = lap["lap_time_seconds"] or 90.0
        interior_steps = sorted(self.sample(range(1, 40), self.choice([0, 3, 12, 30])))
        steps = [
            step for step in [0, *interior_steps, 40] if self.random() >= 3 * faults
        ]
        samples = []
        for step in steps:
            distance_step = step - self.choice([1, 1, 7]) * (self.random() < 2 * faults)
            time_step = step - (self.random() < faults)
            time_step += (0 < step < 40) * self.choice([0, 0.13, 0.71])
            values = {
                "distance": length * distance_step / 40,
                "time_seconds": seconds * time_step / 40,
                "speed": self.choice([0.0, 80.0, 121.0, 200.0, 317.0, 655.0]),
                "throttle": self.choice([0.0, 40.0, 99.0, 104.0]),
                "brake": self.random() < 0.4,
                "n_gear": self.randrange(1, 4),
                "rpm": self.choice([9000.0, 11000.0]),
                "drs": self.choice([0, 8, 10, 12]),
            }
            key = {"driver_code": lap["driver_code"], "lap_number": lap["lap_number"]}
            samples.append(
                {**key, **{name: self.maybe(x, faults) for name, x in values.items()}}
            )
        return samples

    def provider_tables(self):
        downloads, feed_laps, feed_samples = [], [], []
        payload = self.session()
        for download_id in range(1, 15):
            session = dict(self.choice(SESSIONS[2:]))
            if session["session_name"] == "Q":
                session["session_name"] = self.maybe("Q", 0.5)
            fetched_at = timestamp_at(3600 * self.randrange(3))
            downloads.append(
                {**session, "download_id": download_id, "fetched_at": fetched_at}
            )
            laps, samples = payload = self.choice([payload, self.session()])
            if download_id % 5:
                feed_laps += [_to_feed_row(row, download_id) for row in laps]
            if download_id % 3:
                feed_samples += [_to_feed_row(row, download_id) for row in samples]
        return {
            "downloads": downloads,
            "feed_laps": feed_laps,
            "feed_samples": feed_samples,
        }

    def ruling(self, ruling_id):
        return {
            **self.choice(SESSIONS),
            "ruling_id": ruling_id,
            "driver_code": self.choice(CODES[::2] + [None]),
            "lap_number": self.choice([1, 2, 3, None]),
            "issued_at": timestamp_at(
                self.choice([0, 1800, 1950, 2100.000001, 200_000])
            ),
            "verdict": self.choice(VERDICTS),
            "reason": self.maybe("track limits", 0.3),
        }


def _to_feed_row(row, download_id):
    feed_row = {**row, "download_id": download_id}
    for name, seconds in row.items():
        if name.endswith("_seconds") and seconds is not None:
            feed_row[name.replace("_seconds", "_us")] = round(seconds * 1e6)
            feed_row["sampled_at"] = timestamp_at(seconds)
    return feed_row
