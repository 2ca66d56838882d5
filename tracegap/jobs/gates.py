"""Quality gates: compute and test each session, and decide which sessions can be published.

All 35 tests in ``plans.suite`` run independently for each session. With gating enabled, a session
that fails a staging test is not resampled, and a session that fails any test is not published.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from tracegap.keys import SESSION_KEY
from tracegap.plans import gaps, suite, teams, traces
from tracegap.plans.comparison import LapComparison, select_pairs
from tracegap.plans.sessions import exclude_sessions
from tracegap.sources.scratch import materialize

PUBLISHED, NO_GAPS = "published", "no_gaps"
# Reported as a failed test when an out-of-range distance leaves a session without segments.
LENGTH_IN_RANGE_TEST = "nominal_length_in_range"


@dataclass(frozen=True)
class CheckedSessions:
    """Per-session ``status``, ``failed_tests`` and test results, along with the rows to publish.

    ``comparison`` and ``profiles`` cover only the sessions that were resampled.
    """

    statuses: DataFrame
    held_back: DataFrame
    test_results: DataFrame
    dimension: DataFrame
    fact: DataFrame
    comparison: LapComparison
    profiles: DataFrame


def run_quality_gates(
    laps: DataFrame,
    samples: DataFrame,
    *,
    gated: bool = True,
    exclude_deleted: bool = False
) -> CheckedSessions:
    """Eagerly compute and test each session in the staged laps and samples.

    If ``gated`` is false, failures are only recorded, and ``held_back`` contains just the sessions
    whose segment index would overflow.
    """
    lap_stats = materialize(traces.compute_lap_stats(samples))
    input_checks = materialize(
        suite.count_input_violations(laps, lap_stats, SESSION_KEY)
    )
    staging_failures = input_checks.where(
        col("relation").isin(suite.STAGED_RELATIONS) & (col("violations") > 0)
    )
    eligible_laps = exclude_sessions(laps, staging_failures) if gated else laps
    comparison = LapComparison(
        eligible_laps, samples, lap_stats, exclude_deleted=exclude_deleted
    )
    profiles = comparison.stored_profiles()
    fact = materialize(gaps.gap_fact(select_pairs(profiles)))
    dimension = teams.build_driver_dimension(laps)
    result_checks = suite.count_result_violations(
        profiles, fact, dimension, SESSION_KEY
    )

    overflow_sessions = gaps.find_segment_overflow_sessions(comparison.roster)
    sessions = materialize(
        suite.collect_session_failures(input_checks.unionByName(result_checks))
        .join(
            fact.groupBy(*SESSION_KEY).agg(count("*").alias("segments")),
            SESSION_KEY,
            "left",
        )
        .join(
            overflow_sessions.withColumn("other_failure", lit(LENGTH_IN_RANGE_TEST)),
            SESSION_KEY,
            "left",
        )
    )
    statuses = sessions.select(
        *SESSION_KEY, _status_column(gated), _failed_tests_column(gated)
    )
    if gated:
        blocked_sessions = statuses.where(col("status") != PUBLISHED)
        fact = exclude_sessions(fact, blocked_sessions)
        dimension = exclude_sessions(dimension, blocked_sessions)
    else:
        blocked_sessions = statuses.where(
            array_contains("failed_tests", LENGTH_IN_RANGE_TEST)
        )
    test_results = suite.build_session_results(sessions, gated=gated)
    return CheckedSessions(
        statuses, blocked_sessions, test_results, dimension, fact, comparison, profiles
    )


def _status_column(gated: bool) -> Column:
    gap_status = when(isnull("segments"), NO_GAPS).otherwise(PUBLISHED)
    failure_status = (
        when(suite.has_failure_in(suite.STAGED_RELATIONS), "staging_failed")
        .when(suite.has_failure_in(["driver_dimension"]), "dimension_failed")
        .when(size("failures") > 0, "reconciliation_failed")
    )
    return (failure_status.otherwise(gap_status) if gated else gap_status).alias(
        "status"
    )


def _failed_tests_column(gated: bool) -> Column:
    """Return the sorted names of failed tests, such as ``lap_id_unique``, or null if none failed."""

    def format_test_name(failure: Column) -> Column:
        column_name = when(failure["column_name"] != "", failure["column_name"])
        return concat_ws("_", column_name, failure["check_name"])

    def was_run(failure: Column) -> Column:
        return ~(lit(gated) & suite.has_upstream_failure(failure["relation"]))

    failures = F.filter("failures", was_run)
    test_names = array_compact(
        array_append(transform(failures, format_test_name), col("other_failure"))
    )
    return when(size(test_names) > 0, sort_array(array_distinct(test_names))).alias(
        "failed_tests"
    )
