"""Export the gap fact table as one CSV file per session and driver, for users without Spark."""

from contextlib import AbstractContextManager

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    from_csv,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tracegap.functions.text import fixed_decimals
from tracegap.keys import ENTRANT_KEY, SESSION_KEY
from tracegap.operators.sieve import join_with_prefilter
from tracegap.operators.skew import join_by_group
from tracegap.sources import files, session_table, task_files
from tracegap.sources.leases import leased
from tracegap.sources.schemas import INT, LONG, DOUBLE, SESSION_FIELDS, STRING, fields
from tracegap.sources.scratch import materialize
from tracegap.sources.task_files import write_file
from tracegap.sources.versioned import KeyedChangelog

# Downstream consumers expect this Portuguese header: segment start, segment end, time gained or
# lost, cumulative delta and minimum speed.
LINE_SCHEMA = StructType(
    fields(
        trecho_inicio_m=INT,
        trecho_fim_m=INT,
        ganho_perda_s=DOUBLE,
        acumulado_s=DOUBLE,
        vel_minima_kph=DOUBLE,
    )
)
MANIFEST_SCHEMA = StructType(
    SESSION_FIELDS
    + fields(
        driver_code=STRING, path=STRING, status=STRING, data_lines=LONG, sha256=STRING
    )
)

CURRENT = "current"
WITHDRAWN = "withdrawn"
UNFINISHED = "unfinished"
ADDED, REPLACED = "added", "replaced"
MISSING = "missing"
ALTERED = "altered"
OUTDATED = "outdated"


class GapCsvFolder:
    """Reports ``season=2024/round=01/session=Q/gap_ZAV1.csv`` with lines in track order.

    A report's path never changes, so links to it stay good. Tasks replace each file in one step. A
    withdrawn report keeps its path and its header, and has no lines.

    The manifest lists every report, so that an update finds those to withdraw without listing any
    folder. Reports are entered as unfinished before they are written. An update that was stopped
    thus leaves no file that the next one does not know of. Updates by several jobs take turns.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._manifest = KeyedChangelog(
            spark, f"{root}/_manifest", MANIFEST_SCHEMA, ENTRANT_KEY
        )

    def manifest(self) -> DataFrame:
        """Return each report's root-relative ``path``, ``status``, ``data_lines`` and ``sha256``."""
        return self._manifest.read()

    def write(self, fact_df: DataFrame) -> DataFrame:
        """Upsert the reports for the drivers in ``fact_df``, leaving all others unchanged.

        Like the other update methods, returns the ``path`` and ``outcome`` of each affected report.
        """
        with self.turn():
            return self.publish(self._draft(fact_df, self.manifest(), "left"))

    def replace_all(self, fact_df: DataFrame) -> DataFrame:
        """Write the reports in ``fact_df`` and withdraw all others."""
        with self.turn():
            return self.publish(self.draft(fact_df))

    def turn(self) -> AbstractContextManager[None]:
        """Return a context manager for the update lease. Hold it across ``draft`` and ``publish``."""
        return leased(self.spark, f"{self.root}/_lease")

    def draft(
        self, fact_df: DataFrame, sessions_df: DataFrame | None = None
    ) -> DataFrame:
        """Materialize the expected reports for ``sessions_df`` (default: all) without publishing.

        The result has the reports in ``fact_df``, plus a header-only draft for every other report
        in those sessions.
        """
        manifest_df = self.manifest()
        if sessions_df is not None:
            manifest_df = join_by_group(
                manifest_df, sessions_df.select(*SESSION_KEY), SESSION_KEY, "left_semi"
            )
        return self._draft(fact_df, manifest_df, "full")

    def publish(self, drafts_df: DataFrame) -> DataFrame:
        """Write the draft reports and record them in the manifest."""
        self._manifest.put(drafts_df.withColumn("status", lit(UNFINISHED)))
        task_files.for_each_path(
            drafts_df.select("path", "text"), self.root, _write_report
        )
        self._manifest.put(drafts_df)
        return drafts_df.select(*ENTRANT_KEY, "path", "outcome")

    def faulty(self, drafts_df: DataFrame) -> DataFrame:
        """Return the drafts that differ from the published reports, with a ``fault`` column.

        Checksums are computed on the executors. A report is ``missing`` if its file does not exist,
        ``unfinished`` if its update was interrupted, ``altered`` if the file does not match the
        manifest, and ``outdated`` if it matches but the gap data has since changed.
        """
        fault = (
            when(isnull("digest"), MISSING)
            .when(col("listed.status") == UNFINISHED, UNFINISHED)
            .when(~col("digest").eqNullSafe(col("listed.sha256")), ALTERED)
            .when(col("digest") != col("sha256"), OUTDATED)
        )
        digests_df = drafts_df.drop("text").join(
            task_files.compute_file_digests(drafts_df, self.root), "path"
        )
        faults_df = digests_df.select("path", fault.alias("fault")).where(
            isnotnull("fault")
        )
        return materialize(join_with_prefilter(drafts_df, faults_df, ["path"]))

    def read(self) -> DataFrame:
        """Read all data lines, with the session key and driver code parsed from each file path.

        Files are listed and read lazily on the executors. No paths are collected to the Spark driver.
        """
        if not files.exists(self.spark, f"{self.root}/season=*"):
            return files.create_empty_df(
                self.spark,
                StructType([*MANIFEST_SCHEMA[: len(ENTRANT_KEY)], *LINE_SCHEMA]),
            )
        patterns = [*session_table.PARTITION_PATTERNS, "gap_*.csv"]
        files_df = task_files.list_tree(self.spark, self.root, patterns).where(
            isnotnull("size")
        )
        escaped_code = regexp_extract("path", r"/gap_([^/]*)\.csv$", 1)
        driver_code = url_decode(translate(escaped_code, "_", "%")).alias("driver_code")
        lines = regexp_extract_all(col("content").cast("string"), lit(r"[^\r\n]+"), 0)
        parsed_line = from_csv("line", LINE_SCHEMA.toDDL(), {"mode": "FAILFAST"})
        return (
            task_files.read_file_contents(files_df, self.root)
            .select(
                *session_table.parse_session_key("path"),
                driver_code,
                lines.alias("lines"),
            )
            .select(*ENTRANT_KEY, posexplode_outer("lines").alias("number", "line"))
            .where(col("number") > 0)
            .select(*ENTRANT_KEY, inline(array(parsed_line)))
        )

    def _draft(self, fact_df: DataFrame, manifest_df: DataFrame, how: str) -> DataFrame:
        manifest_entry = struct("status", "sha256").alias("listed")
        manifest_df = manifest_df.where(col("status") != WITHDRAWN).select(
            *ENTRANT_KEY, manifest_entry
        )
        is_withdrawn = isnull("lines")
        lines = coalesce("lines", array())
        outcome = (
            when(is_withdrawn, WITHDRAWN)
            .when(isnull("listed"), ADDED)
            .otherwise(REPLACED)
        )
        return materialize(
            _collect_report_lines(fact_df)
            .join(manifest_df, ENTRANT_KEY, how)
            .select(
                *ENTRANT_KEY,
                "listed",
                _report_path().alias("path"),
                outcome.alias("outcome"),
                when(is_withdrawn, WITHDRAWN).otherwise(CURRENT).alias("status"),
                size(lines).cast("long").alias("data_lines"),
                concat_ws("\n", lit(",".join(LINE_SCHEMA.names)), lines, lit("")).alias(
                    "text"
                ),
            )
            .withColumn("sha256", sha2("text", 256))
        )


def _collect_report_lines(fact_df: DataFrame) -> DataFrame:
    """Collect the sorted CSV ``lines`` per session and driver, at most one per grid point of a lap."""
    values = [
        col("segment_start_m").cast("string"),
        col("segment_end_m").cast("string"),
        fixed_decimals(col("delta_change_seconds"), 4),
        fixed_decimals(col("cumulative_delta_seconds"), 4),
        fixed_decimals(col("min_speed_kph"), 1),
    ]
    line = struct("segment_start_m", array_join(array(*values), ",", "").alias("text"))
    return fact_df.groupBy(*ENTRANT_KEY).agg(
        sort_array(collect_list(line))["text"].alias("lines")
    )


def _report_path() -> Column:
    """Build the report path, escaping driver code bytes outside ``[A-Za-z0-9]`` as ``_`` plus hex."""

    def escape_char(char: Column) -> Column:
        escape_sequence = regexp_replace(F.hex(char), "..", "_$0")
        return when(char.rlike("[A-Za-z0-9]"), char).otherwise(escape_sequence)

    escaped_code = array_join(transform(split("driver_code", ""), escape_char), "")
    return format_string(
        "%s/gap_%s.csv", session_table.session_path_column(), escaped_code
    )


def _write_report(fs: FileSystem, path: str, text: str) -> None:
    fs.create_dir(path.rpartition("/")[0])
    write_file(fs, path, text.encode())
