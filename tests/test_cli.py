import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import worked_session as worked
from tests.builders import (
    make_arrow_table,
    make_download,
    make_feed_lap,
    make_feed_trace,
    ruling,
)
from tests.compare import list_data_files
from tracegap.cli import main


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under the test's temp directory."""
    lap_times = {"A": 60.0, "B": 61.0}
    tables = {
        "downloads": [make_download(1, 0), make_download(2, 0, round_number=2)],
        "feed_laps": [
            make_feed_lap(n, code, 1, time)
            for n in (1, 2)
            for code, time in lap_times.items()
        ],
        "feed_samples": [
            row
            for code in lap_times
            for row in make_feed_trace(1, code, 1, lap_times[code])
        ],
        "lap_rulings": [ruling(1, "A", 1, 0, "deleted")],
    }
    (tmp_path / "data").mkdir()
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rows), tmp_path / "data" / f"{name}.parquet"
        )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_stages_read_persisted_output_of_previous_stage(run, tmp_path, capsys):
    def report_last_row():
        assert run("report --marts @marts --reports @csv --driver b") == 0
        (file,) = (tmp_path / "csv").rglob("*.csv")
        return file.read_text().splitlines()[-1]

    assert run("ingest --data @data --raw @raw --season 2025 --round 1") == 0
    assert run("build --raw @raw --marts @marts") == 0
    stdout = capsys.readouterr().out
    assert "sessions landed: 1" in stdout and "published" in stdout
    assert report_last_row() == "1000,1100,0.0020,1.0000,59.0"

    assert (
        run("rulings --data @data --raw @raw --refresh @marts --exclude-deleted") == 0
    )
    assert report_last_row() == "1000,1100,0.0000,0.0000,59.0"


def test_error_message_includes_unknown_driver(run, capsys):
    assert run("report --marts @marts --reports @csv --driver nobody") == 1
    assert "NOBODY" in capsys.readouterr().err


def test_unknown_archive_or_session_fails_without_writing(run, tmp_path):
    assert run("build --raw @typo --marts @marts") == 1
    assert run("report --marts @typo --reports @csv") == 1
    assert run("ingest --data @data --raw @raw --season 1999 --round 1") == 1
    assert [path.name for path in tmp_path.iterdir()] == ["data"]


def test_season_option_requires_round(run):
    with pytest.raises(SystemExit):
        run("ingest --data @data --raw @raw --season 2025")


def test_query_writes_result_to_output_path(run, tmp_path):
    assert run("query content_fingerprint --data @data --output @result") == 0
    assert pq.read_table(tmp_path / "result").num_rows == 2


def test_stream_processes_available_files_and_stops(run, tmp_path, capsys):
    inbox = tmp_path / "inbox/downloads"
    inbox.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("downloads", [make_download(1, 0)]),
        inbox / "announced.parquet",
    )
    assert run("follow archive --inbox @inbox --into @raw --data @data") == 0
    assert run("inventory --raw @raw") == 0
    assert "|telemetry|2025|1|Q|01|10|2|0|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "job, stored", [("leaderboard", "table"), ("ruled-laps", "table")]
)
def test_each_streaming_job_reads_its_source_directories(run, tmp_path, job, stored):
    input_tables = {
        "laps": worked.laps(),
        "telemetry": worked.samples(),
        "lap_rulings": [ruling(1, "AAA", 1, 0, "noted")],
    }
    for name, rows in input_tables.items():
        (tmp_path / "inbox" / name).mkdir(parents=True)
        pq.write_table(
            make_arrow_table(name, rows), tmp_path / "inbox" / name / "new.parquet"
        )
    pq.write_table(
        make_arrow_table("laps", worked.laps()), tmp_path / "data/laps.parquet"
    )
    assert run(f"follow {job} --inbox @inbox --into @live --data @data") == 0
    assert list_data_files(tmp_path / "live" / stored)


def test_imports_provider_folders(run, tmp_path):
    partition_path = "season=2025/round=01/session=Q"
    for kind in ("laps", "telemetry"):
        folder = tmp_path / "old" / kind / partition_path
        folder.mkdir(parents=True)
        pq.write_table(
            pa.table({"Driver": ["A"], "LapNumber": [1.0]}), folder / f"{kind}.parquet"
        )
    assert run("import --folders @old --raw @raw") == 0
    for kind in ("laps", "telemetry"):
        (file,) = list_data_files(tmp_path / "raw" / kind / partition_path)
        assert pq.ParquetFile(file).read()["driver_code"].to_pylist() == ["A"]


def test_marts_pass_checks_and_output_option_writes_full_tables(run, tmp_path):
    assert run("run --data @data --raw @raw --marts @marts --reports @csv") == 0
    assert run("check --marts @marts") == 0
    assert run("inventory --raw @raw --output @folders") == 0
    assert run("report --marts @marts --reports @csv --driver a --output @summary") == 0
    outputs = ["folders", "summary/headlines", "summary/extreme_segments"]
    assert [pq.read_table(tmp_path / name).num_rows for name in outputs] == [3, 1, 3]


def test_ingest_refreshes_marts_and_reports(run, tmp_path, capsys):
    command = "ingest --data @data --raw @raw --season 2025 --round 1 --writer me --refresh @marts"
    assert run(f"{command} --reports @csv") == 0
    assert run("report --marts @marts --reports @csv --season 2025 --round 1") == 0
    assert run("recover --marts @marts") == 0
    assert capsys.readouterr().out.splitlines() == [
        "reports added: 2",
        "sessions landed: 1",
        "reports replaced: 2",
        "nothing to finish",
    ]
    assert (tmp_path / "csv/season=2025/round=01/session=Q/gap_B.csv").exists()


def test_compacts_and_buckets_archive_and_splits_feed_into_laps(
    run, spark, tmp_path, capsys
):
    assert run("ingest --data @data --raw @raw") == 0
    assert run("compact --raw @raw --file-rows 4 --season 2025 --round 1") == 0
    assert len(list_data_files(tmp_path / "raw/telemetry")) == 3
    assert (
        run("compact --raw @raw --file-rows 4 --untidy")
        == run("recover --raw @raw")
        == 0
    )
    assert "sessions compacted: 0\nnothing to undo" in capsys.readouterr().out
    assert run("layout --raw @raw --output @layout") == 0
    needs_compaction_df = spark.read.parquet(str(tmp_path / "layout")).where(
        "NOT is_tidy"
    )
    assert [
        (row.kind, row.files, row.rows) for row in needs_compaction_df.collect()
    ] == [("telemetry", 3, 10)]
    assert (
        run("bucket --raw @raw --into @by-lap --table archived_samples --buckets 2")
        == 0
    )
    assert spark.table("archived_samples").count() == 10
    assert run("cut --data @data --into @cut") == 0
    assert "samples in laps: 0, set aside: 10" in capsys.readouterr().out
