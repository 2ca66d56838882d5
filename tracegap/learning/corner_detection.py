"""Infer corner maps from telemetry using models trained on already mapped circuits."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    pmod,
    row_number,
    struct,
    transform,
    when,
)

from tracegap.functions.numeric import clip, safe_ratio
from tracegap.keys import SESSION_KEY
from tracegap.learning.linear import as_features, fit_linear, fit_probability
from tracegap.plans import traces
from tracegap.plans.sessions import with_circuit
from tracegap.sources.scratch import materialize

POSITION_BIN_M = 20
# A position bin within this distance of a mapped apex is a positive training example.
APEX_TOLERANCE_M = 25
# Minimum spacing between two apexes, in bins.
APEX_SPACING_BINS = 5
# Fallback distance from a corner's entry or exit to its apex when there is no training data.
DEFAULT_HALF_CORNER_M = 100.0
# Search for braking onset and throttle recovery up to this many bins from an apex.
CORNER_EXTENT_BINS = 12
# Cross-validation folds for mapped circuits. Each is scored by a model trained on the others.
NUM_FOLDS = 2


def detect_corners(
    samples: DataFrame, calendar: DataFrame, corners: DataFrame
) -> DataFrame:
    """Detect each circuit's corners from telemetry, in the format of the corner table.

    A classifier finds the apexes. Two regressions then estimate the entry from the braking
    distance before the apex, and the exit from the throttle recovery distance after it.

    Rows where ``is_mapped`` is false form the new maps. The rest serve as validation: their apexes
    are out-of-fold predictions, and ``apex_error_m`` is the distance to the nearest mapped apex.

    All samples for a circuit are aggregated into one speed and pedal profile, so later steps
    process one row per 20 m of track.
    """
    features_df = _build_track_profiles(samples, calendar).withColumns(
        {**_build_features(), **_pedal_distances()}
    )
    bins = materialize(_with_nearest_corner(features_df, corners))
    ranking_key = struct("confidence", "spot")
    peak_window = _track_range_window(-APEX_SPACING_BINS, APEX_SPACING_BINS)
    apexes = materialize(
        bins.withColumn("confidence", _out_of_fold_probability(bins))
        .withColumn("is_peak", ranking_key == F.max(ranking_key).over(peak_window))
        .where(col("is_peak") & (col("confidence") >= 0.5))
    )
    apex_m = col("at_m")
    entry_offset_m = _fit_corner_extent(
        apexes, apex_m - col("mapped_entry_m"), "braking_m"
    )
    exit_offset_m = _fit_corner_extent(
        apexes, col("mapped_exit_m") - apex_m, "recovery_m"
    )
    return apexes.select(
        "circuit_id",
        row_number().over(_track_window()).alias("corner_number"),
        greatest(apex_m - entry_offset_m, lit(0.0)).alias("entry_m"),
        apex_m.alias("apex_m"),
        (apex_m + exit_offset_m).alias("exit_m"),
        col("speed").alias("apex_speed_kph"),
        "confidence",
        col("apex_error_m").isNotNull().alias("is_mapped"),
        "apex_error_m",
        (apex_m - col("braking_m")).alias("braking_onset_m"),
        (apex_m + col("recovery_m")).alias("full_throttle_m"),
    )


def _track_window() -> WindowSpec:
    return Window.partitionBy("circuit_id").orderBy("spot")


def _track_range_window(start: int, end: int) -> WindowSpec:
    return _track_window().rangeBetween(start, end)


def _build_track_profiles(samples: DataFrame, calendar: DataFrame) -> DataFrame:
    """Average speed and pedal inputs per circuit and position bin.

    Failed distance channels read 0 and are excluded. Samples are pre-aggregated per session before
    the calendar join, and each session has equal weight.
    """
    channels = {
        "speed": clip(col("speed_kph"), 0, 400),
        "throttle": clip(col("throttle_pct") / 100, 0, 1),
        "braking": col("is_braking").cast("double"),
    }
    return (
        traces.trace_samples(samples)
        .where(col("distance_m") > 0)
        .groupBy(*SESSION_KEY, floor(col("distance_m") / POSITION_BIN_M).alias("spot"))
        .agg(*[avg(value).alias(name) for name, value in channels.items()])
        .transform(with_circuit, calendar)
        .groupBy("circuit_id", "spot")
        .agg(*[avg(name).alias(name) for name in channels])
        .withColumn("at_m", (col("spot") + 0.5) * POSITION_BIN_M)
    )


def _build_features() -> dict[str, Column]:
    """Build circuit-independent features comparing each bin with the 100 m on either side."""
    preceding = _track_range_window(-5, -1)
    following = _track_range_window(1, 5)
    speed = col("speed")
    speed_drop = 1 - safe_ratio(speed, F.max(speed).over(preceding))
    speed_recovery = 1 - safe_ratio(speed, F.max(speed).over(following))
    above_local_min = 1 - safe_ratio(
        F.min(speed).over(_track_range_window(-3, 3)), speed
    )
    return as_features(
        slowed=clip(speed_drop, -0.2, 0.2),
        recovers=clip(speed_recovery, -0.2, 0.2),
        dip=clip(least(speed_drop, speed_recovery), 0, 0.1),
        above_slowest=clip(above_local_min, 0, 0.3),
        braked=F.max("braking").over(preceding),
        still_braking=avg("braking").over(_track_range_window(1, 2)),
        lifting=1 - col("throttle"),
        powers_out=F.max("throttle").over(following),
    )


def _pedal_distances() -> dict[str, Column]:
    """Return the distances in metres from the last braking onset and to the next full throttle."""
    position_m = col("at_m")
    is_braking = col("braking") >= 0.5
    is_onset = is_braking & ~lag(is_braking).over(_track_window()).eqNullSafe(True)
    preceding = _track_range_window(-CORNER_EXTENT_BINS, 0)
    following = _track_range_window(0, CORNER_EXTENT_BINS)
    recovery_m = (
        F.min(when(col("throttle") >= 0.9, position_m)).over(following) - position_m
    )
    return as_features(
        braking_m=position_m - F.max(when(is_onset, position_m)).over(preceding),
        recovery_m=coalesce(recovery_m, lit(CORNER_EXTENT_BINS * POSITION_BIN_M)),
    )


def _with_nearest_corner(bins: DataFrame, corners: DataFrame) -> DataFrame:
    """Add ``apex_error_m`` and the entry and exit of the nearest mapped corner, or nulls if none.

    A missing apex defaults to the corner's midpoint.
    """
    apex = coalesce("apex_m", (col("entry_m") + col("exit_m")) / 2).alias("apex_m")
    mapped_corners = collect_list(struct(apex, "entry_m", "exit_m")).alias("mapped")

    def to_candidate(corner: Column) -> Column:
        return struct(
            F.abs(corner["apex_m"] - col("at_m")).alias("apex_error_m"),
            *[
                corner[boundary].alias(f"mapped_{boundary}")
                for boundary in ("entry_m", "exit_m")
            ],
        )

    return (
        bins.join(
            corners.groupBy("circuit_id").agg(mapped_corners), "circuit_id", "left"
        )
        .withColumn("nearest", array_min(transform("mapped", to_candidate)))
        .select(*bins.columns, "nearest.*")
    )


def _out_of_fold_probability(bins: DataFrame) -> Column:
    """Return each bin's apex probability from a model that was not trained on its circuit."""
    is_mapped = isnotnull("apex_error_m")
    fold = pmod("circuit_id", lit(NUM_FOLDS))
    fold_predictions = [
        when(
            is_mapped & (fold == fold_id),
            _fit_apex_probability(bins.where(is_mapped & (fold != fold_id))),
        )
        for fold_id in range(NUM_FOLDS)
    ]
    return coalesce(*fold_predictions, _fit_apex_probability(bins.where(is_mapped)))


def _fit_apex_probability(mapped_bins: DataFrame) -> Column:
    """Fit the apex probability. Fall back to the speed dip's depth if either class is missing."""
    train_df = mapped_bins.withColumn(
        "label", (col("apex_error_m") <= APEX_TOLERANCE_M).cast("double")
    )
    if train_df.select("label").distinct().count() < 2:
        return col("dip") * 10
    return fit_probability(
        LogisticRegression(regParam=0.01, tol=1e-4), train_df, list(_build_features())
    )


def _fit_corner_extent(
    apexes: DataFrame, mapped_extent_m: Column, feature: str
) -> Column:
    """Fit the distance from apex to corner boundary, training on the detected mapped corners."""
    train_df = apexes.where(col("apex_error_m") <= 2 * APEX_TOLERANCE_M).withColumn(
        "label", mapped_extent_m
    )
    if train_df.isEmpty():
        return lit(DEFAULT_HALF_CORNER_M)
    extent_m = fit_linear(LinearRegression(regParam=1.0), train_df, [feature])
    return greatest(extent_m, lit(POSITION_BIN_M / 2))
