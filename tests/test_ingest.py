from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    make_download,
    feed,
    make_feed_lap,
    make_feed_trace,
    lap,
    ruling,
    table,
)
from tests.compare import collect_sorted_rows
from tracegap.jobs import ingest
from tracegap.jobs.rulings import merge_rulings
from tracegap.plans import landing


def make_single_lap_feed(spark, downloads):
    download_ids = [row["download_id"] for row in downloads]
    laps = [
        make_feed_lap(download_id, "A", 1, 60.0 + download_id)
        for download_id in download_ids
    ]
    samples = [
        row
        for download_id in download_ids
        for row in make_feed_trace(download_id, "A", 1, 60.0 + download_id)
    ]
    return feed(spark, downloads, laps, samples)


def test_new_columns_pass_through_and_missing_channels_become_null(spark):
    base_feed = make_single_lap_feed(spark, [make_download(1, 0)])
    drifted_feed = replace(
        base_feed,
        laps=base_feed.laps.withColumns(
            {"warm_up_us": lit(2_500_000), "mood": lit("fine")}
        ),
        samples=base_feed.samples.drop("drs"),
    )
    laps = landing.extract_raw_laps(drifted_feed, drifted_feed.downloads)
    assert collect_sorted_rows(laps, "warm_up_seconds", "mood") == [(2.5, "fine")]
    samples = landing.extract_raw_telemetry(drifted_feed, drifted_feed.downloads)
    assert samples.dtypes[-1] == ("drs", "bigint") and "pos_x" not in samples.columns
