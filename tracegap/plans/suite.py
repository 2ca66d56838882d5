"""The suite of 35 data quality tests, with violations counted overall or per session.

Violation counts have the ``group_cols`` followed by ``relation``, ``check_name``, ``column_name``
and ``violations``. A group with no rows in a relation has no counts for that relation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tracegap.functions.text import composite_key
from tracegap.keys import ENTRANT_KEY, SESSION_KEY
from tracegap.operators import checks
from tracegap.operators.columns import union_all
from tracegap.operators.sizing import repartition_by_size
from tracegap.plans import gaps, quality, staging, teams
from tracegap.plans.comparison import GRID_STEPS, select_pairs
from tracegap.plans.quality import REQUIRED_COLUMNS

TEST_KEY = ["relation", "check_name", "column_name"]
TESTS = [
    *[
        (relation, "unique", columns[0])
        for relation, columns in REQUIRED_COLUMNS.items()
    ],
    *[
        (relation, "not_null", name)
        for relation, names in REQUIRED_COLUMNS.items()
        for name in names
    ],
    ("segment_gaps", "relationship", "driver_code"),
    ("stage_laps", "sector_sums", ""),
    ("stage_laps", "single_session", ""),
    ("delta_to_pole", "final_delta", ""),
]

STAGED_RELATIONS = ["stage_laps", "stage_telemetry"]
# Direct and transitive dependencies of each relation.
UPSTREAM_RELATIONS = {
    "driver_dimension": ["stage_laps"],
    "resample_to_grid": STAGED_RELATIONS,
    "delta_to_pole": [*STAGED_RELATIONS, "resample_to_grid"],
    "segment_gaps": [
        *STAGED_RELATIONS,
        "resample_to_grid",
        "delta_to_pole",
        "driver_dimension",
    ],
}


def count_input_violations(
    laps: DataFrame, lap_stats: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count violations in staged laps, the driver dimension and samples (via ``lap_stats``)."""
    sector_sum_counts = checks.count_violations(
        quality.check_sector_sums(laps), "sector_sums", by=group_cols
    )
    return union_all(
        [
            _count_column_violations("stage_laps", laps, group_cols),
            _with_relation("stage_laps", sector_sum_counts),
            _with_relation(
                "stage_telemetry", _count_sample_violations(lap_stats, group_cols)
            ),
            _count_column_violations(
                "driver_dimension",
                teams.build_driver_dimension(laps),
                group_cols,
                SESSION_KEY,
            ),
        ]
    )


def count_result_violations(
    profiles: DataFrame,
    gap_fact: DataFrame,
    driver_dim: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count violations in the grid, delta and fact tables derived from ``stored_profiles``."""
    # Duplicate keys share a prefix. Partitioning laps by that prefix lets their grid points be
    # exploded and compared within each partition, instead of shuffling every point.
    prefix_cols = ["key_stem"]
    partitioned = profiles.withColumn(
        *prefix_cols, composite_key(*ENTRANT_KEY)
    ).repartition(*prefix_cols)
    partitioned = repartition_by_size(
        partitioned, prefix_cols, profiles.count() * (GRID_STEPS + 1)
    )
    segments = repartition_by_size(gap_fact, ["gap_id"], gap_fact.count())
    unreconciled = quality.check_final_delta(select_pairs(profiles))
    grid = gaps.build_grid_table(partitioned, prefix_cols)
    deltas = gaps.build_delta_table(select_pairs(partitioned), prefix_cols)
    return union_all(
        [
            _count_column_violations(
                "resample_to_grid", grid, group_cols, prefix_cols, "grid_index"
            ),
            _count_column_violations(
                "delta_to_pole", deltas, group_cols, prefix_cols, "grid_index"
            ),
            _with_relation(
                "delta_to_pole",
                checks.count_violations(unreconciled, "final_delta", by=group_cols),
            ),
            _count_column_violations("segment_gaps", segments, group_cols),
            _with_relation(
                "segment_gaps",
                checks.count_orphans(gap_fact, driver_dim, ENTRANT_KEY, group_cols),
            ),
        ]
    )


def quality_report(
    laps: DataFrame, lap_stats: DataFrame, profiles: DataFrame, gap_fact: DataFrame
) -> DataFrame:
    """Run all 35 tests across all sessions, regardless of failures, and add a ``passed`` flag."""
    single_session_counts = checks.count_violations(
        quality.check_single_session(laps), "single_session"
    )
    counts = [
        count_input_violations(laps, lap_stats),
        _with_relation("stage_laps", single_session_counts),
        count_result_violations(profiles, gap_fact, teams.build_driver_dimension(laps)),
    ]
    return union_all(counts).withColumn("passed", col("violations") == 0)


def collect_session_failures(counts: DataFrame) -> DataFrame:
    """Aggregate per-session violation counts into one row per session with a ``failures`` array."""
    failure = when(col("violations") > 0, struct(*TEST_KEY, "violations"))
    return counts.groupBy(*SESSION_KEY).agg(collect_list(failure).alias("failures"))


def has_failure_in(relations: Sequence[str]) -> Column:
    """Check whether a session's ``failures`` include a test on any of the given relations."""
    return exists("failures", lambda failure: failure["relation"].isin(list(relations)))


def has_upstream_failure(relation: Column) -> Column:
    """Check whether a session's ``failures`` include a test on a dependency of ``relation``."""
    cases = [
        when(relation == name, has_failure_in(upstream))
        for name, upstream in UPSTREAM_RELATIONS.items()
    ]
    return coalesce(*cases, lit(False))


def build_session_results(session_failures: DataFrame, *, gated: bool) -> DataFrame:
    """Return the ``status`` and ``violations`` of all 35 tests for each session.

    Takes the output of ``collect_session_failures``. If ``gated``, tests on a relation with an
    upstream failure are marked as skipped.
    """
    tests = array(*[lit(list(test)) for test in TESTS])
    session_tests = session_failures.withColumn("test", explode(tests)).withColumns(
        {name: col("test")[index] for index, name in enumerate(TEST_KEY)}
    )
    matching_failures = F.filter(
        "failures",
        lambda failure: array(*[failure[name] for name in TEST_KEY]) == col("test"),
    )
    violations = coalesce(get(matching_failures, 0)["violations"], lit(0))
    is_skipped = lit(gated) & has_upstream_failure(col("relation"))
    status = (
        when(is_skipped, "skipped").when(violations == 0, "passed").otherwise("failed")
    )
    return session_tests.select(
        *SESSION_KEY,
        *TEST_KEY,
        status.alias("status"),
        when(~is_skipped, violations).alias("violations")
    )


def aggregate_results(results: DataFrame) -> DataFrame:
    """Sum per-session results into the ``quality_report`` schema. Skipped tests count as zero."""
    total = coalesce(F.sum("violations"), lit(0))
    return results.groupBy(*TEST_KEY).agg(
        total.alias("violations"), (total == 0).alias("passed")
    )


def _with_relation(relation: str, counts: DataFrame) -> DataFrame:
    return counts.select(lit(relation).alias("relation"), "*")


def _count_column_violations(
    relation: str,
    df: DataFrame,
    group_cols: Sequence[str],
    scope_cols: Sequence[str] = (),
    index_col: str | None = None,
) -> DataFrame:
    key_col, *required_cols = REQUIRED_COLUMNS[relation]
    counts = checks.count_column_violations(
        df, key_col, required_cols, scope_cols, group_cols, index_col
    )
    return _with_relation(relation, counts)


def _count_sample_violations(
    lap_stats: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count violations in staged samples from per-lap statistics, to avoid sorting the samples.

    A sample key is its lap key plus a 1-based index. When several laps share a key, the number
    of duplicated sample keys equals the sample count of the second largest of those laps.
    """
    sample_count = col("count")
    keyed_stats = lap_stats.withColumn("lap_id", staging.lap_id())
    null_counts = {
        "telemetry_sample_id": when(isnull("lap_id"), sample_count),
        "driver_code": when(isnull("driver_code"), sample_count),
        "distance_m": col("without_distance"),
        "elapsed_seconds": col("without_time"),
    }
    null_counters = [
        checks.violation_counter("not_null", name, F.sum(count))
        for name, count in null_counts.items()
    ]
    size_rank = row_number().over(
        Window.partitionBy(*group_cols, "lap_id").orderBy(sample_count.desc())
    )
    ranked = keyed_stats.where(isnotnull("lap_id")).withColumn("place", size_rank)
    duplicate_count = F.sum(when(col("place") == 2, sample_count))
    return checks.aggregate_violations(keyed_stats, null_counters, group_cols).union(
        checks.aggregate_violations(
            ranked,
            [
                checks.violation_counter(
                    "unique", "telemetry_sample_id", duplicate_count
                )
            ],
            group_cols,
        )
    )
