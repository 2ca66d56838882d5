"""Measures of single laps. Every function takes staged samples.

A trace is the samples of one lap that have a distance and a time. The lap is the unit of work,
however large its session is: samples are shuffled once, by lap, and all windows and aggregates
stay within it. The rare lap that is itself too large for one task is split by ``Series``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tracegap.functions.aggregates import value_at_last, value_range, weighted_mean
from tracegap.functions.numeric import relative_to
from tracegap.keys import LAP_KEY
from tracegap.operators import running
from tracegap.operators.columns import all_not_null
from tracegap.operators.series import Series
from tracegap.operators.sieve import join_with_prefilter
from tracegap.plans import timing
from tracegap.plans.staging import SAMPLE_ORDER

KPH_PER_METRE_PER_SECOND = 3.6
FULL_THROTTLE_PCT = 99
# Wing flap codes from this value up mean that the flap is open.
DRS_OPEN_CODE = 10


def _is_trace_sample() -> Column:
    return all_not_null(["driver_code", "lap_number", "distance_m", "elapsed_seconds"])


def trace_samples(samples: DataFrame) -> DataFrame:
    """The samples that belong to a trace."""
    return samples.where(_is_trace_sample())


def best_lap_samples(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """The trace of each driver's fastest lap, unsorted. Other laps' samples are not shuffled."""
    best = timing.best_times(laps).select(*LAP_KEY)
    return join_with_prefilter(trace_samples(samples), best, LAP_KEY, "left_semi")


def count_samples_per_lap(samples: DataFrame) -> DataFrame:
    """The ``count`` of each lap's samples. It reads only key columns, a sliver of the files."""
    return samples.where(all_not_null(LAP_KEY)).groupBy(*LAP_KEY).count()


def compute_lap_stats(samples: DataFrame) -> DataFrame:
    """One row per sampled lap, even one with a null key. No sample is shuffled for it.

    ``count`` counts the samples, and ``stray_samples`` those that are not in a trace, among them
    those ``without_distance`` and ``without_time``.
    ``lap_distance_m`` is the trace's greatest distance, null if the lap has no trace.
    """
    return samples.groupBy(*LAP_KEY).agg(
        count("*").alias("count"),
        count_if(~_is_trace_sample()).alias("stray_samples"),
        count_if(isnull("distance_m")).alias("without_distance"),
        count_if(isnull("elapsed_seconds")).alias("without_time"),
        F.max(when(_is_trace_sample(), col("distance_m"))).alias("lap_distance_m"),
    )


def get_finish_times(samples: DataFrame) -> DataFrame:
    """Each moving trace's last time at its greatest distance: its time at the end of any grid."""
    finish = F.max(struct("distance_m", "elapsed_seconds"))["elapsed_seconds"]
    moving = trace_samples(samples).where(col("distance_m") > 0)
    return moving.groupBy(*LAP_KEY).agg(finish.alias("finish_seconds"))


def get_trace_sort_columns(through: str) -> list[str]:
    """The sort columns of a trace, up to the last channel that the caller uses.

    Later channels only order rows that look the same to that caller. Leaving them out keeps them
    out of the scan and the shuffle.
    """
    return SAMPLE_ORDER[: SAMPLE_ORDER.index(through) + 1]


def build_trace_series(
    samples: DataFrame,
    through: str,
    census: DataFrame | None = None,
    *,
    copies_matter: bool = True
) -> Series:
    """All traces in time order, with the channels of ``trace_order``."""
    order = get_trace_sort_columns(through)
    sizes = (
        count_samples_per_lap(samples)
        if census is None
        else census.where(isnotnull("lap_distance_m"))
    )
    rows = trace_samples(samples).select(*LAP_KEY, *order)
    return Series.of(rows, LAP_KEY, order, sizes, copies_matter=copies_matter)


def with_step_deltas(series: Series) -> Series:
    """Add ``step_m`` and ``step_seconds``, the way and the time since the previous sample."""
    return series.running(
        previous_m=running.lag("distance_m"),
        previous_seconds=running.lag("elapsed_seconds"),
    ).with_columns(
        step_m=col("distance_m") - col("previous_m"),
        step_seconds=col("elapsed_seconds") - col("previous_seconds"),
    )


def normalize_traces(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Place every sample on an axis that ends at 1, which cancels each car's distance drift."""
    length = col("lap_distance_m")
    return (
        build_trace_series(samples, "speed_kph")
        .join(
            timing.best_times(laps).select(*LAP_KEY, lit(True).alias("is_best")), "left"
        )
        .running(
            sample_index=running.row_number(),
            lap_distance_m=running.series_aggregate(F.max, "distance_m"),
            next_distance_m=running.lead("distance_m"),
            next_elapsed_seconds=running.lead("elapsed_seconds"),
        )
        .rows()
        .select(
            *LAP_KEY,
            "sample_index",
            "distance_m",
            "elapsed_seconds",
            "speed_kph",
            length,
            relative_to(col("distance_m"), length).alias("relative_position"),
            relative_to(col("next_distance_m"), length).alias("next_relative_position"),
            "next_elapsed_seconds",
            col("is_best").isNotNull().alias("is_best_trace"),
        )
    )


def sampling_profile(samples: DataFrame) -> DataFrame:
    """How densely and evenly each trace was sampled, which tells what grid it can support."""
    step_m = col("step_m")
    return with_step_deltas(build_trace_series(samples, "distance_m")).aggregate(
        samples=count("*"),
        mean_step_m=avg(step_m),
        max_step_m=F.max(step_m),
        mean_step_seconds=avg("step_seconds"),
        max_step_seconds=F.max("step_seconds"),
        still_steps=count_if(step_m == 0),
        backward_steps=count_if(step_m < 0),
    )


def distance_from_speed(samples: DataFrame) -> DataFrame:
    """Integrate speed by the trapezoid rule and compare the result with the recorded distance."""
    mean_speed = (col("speed_kph") + col("previous_kph")) / 2
    seconds = col("elapsed_seconds") - col("previous_seconds")
    covered = coalesce(seconds * mean_speed / KPH_PER_METRE_PER_SECOND, lit(0.0))
    recorded = col("distance_m") - col("first_m")
    return (
        build_trace_series(samples, "speed_kph")
        .where(col("speed_kph").isNotNull())
        .running(
            sample=running.row_number(),
            first_m=running.first("distance_m"),
            previous_kph=running.lag("speed_kph"),
            previous_seconds=running.lag("elapsed_seconds"),
        )
        .running(integrated=running.running_sum(covered))
        .with_columns(recorded=recorded, drift=recorded - col("integrated"))
        .aggregate(
            samples=count("*"),
            integrated_m=value_at_last("integrated", "sample"),
            recorded_m=value_at_last("recorded", "sample"),
            drift_m=value_at_last("drift", "sample"),
            max_abs_drift_m=F.max(F.abs("drift")),
        )
    )


def braking_zones(series: Series) -> DataFrame:
    """Each trace's unbroken runs of braking. A sample without a brake reading breaks no run."""
    braking = col("is_braking")
    return (
        series.running(
            sample=running.row_number(), was_braking=running.last_before(braking)
        )
        .where(braking)
        .running(zone=running.running_count_if(~col("was_braking").eqNullSafe(True)))
        .aggregate(
            col("zone").cast("int").alias("zone_number"),
            samples=count("*"),
            start_m=min_by("distance_m", "sample"),
            end_m=max_by("distance_m", "sample"),
            duration_seconds=value_range("elapsed_seconds"),
            entry_speed_kph=min_by("speed_kph", "sample"),
            min_speed_kph=F.min("speed_kph"),
        )
    )


def lap_control_usage(samples: DataFrame) -> DataFrame:
    """Throttle, brake, wing flap and gear use per trace. A sample counts until the next one."""
    span = coalesce(col("next_seconds") - col("elapsed_seconds"), lit(0.0))
    return (
        build_trace_series(samples, "drs", copies_matter=False)
        .running(
            next_seconds=running.lead("elapsed_seconds"),
            previous_gear=running.last_before("gear"),
        )
        .aggregate(
            duration_seconds=F.sum(span),
            full_throttle_share=weighted_mean(
                col("throttle_pct") >= FULL_THROTTLE_PCT, span
            ),
            braking_share=weighted_mean(col("is_braking"), span),
            drs_open_share=weighted_mean(col("drs") >= DRS_OPEN_CODE, span),
            mean_rpm=weighted_mean(col("rpm"), span),
            gear_changes=count_if(col("gear") != col("previous_gear")),
        )
    )
