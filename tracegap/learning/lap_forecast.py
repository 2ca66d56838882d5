"""Forecast lap time from the data available at the end of the first sector."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    log,
    percentile_approx,
    var_pop,
    when,
)

from tracegap.functions.numeric import clip, safe_ratio
from tracegap.keys import LAP_KEY
from tracegap.learning.linear import as_features, fit_linear
from tracegap.operators.ranking import exact_median
from tracegap.operators.skew import join_by_group, with_group_totals
from tracegap.plans.sessions import with_circuit
from tracegap.sources.scratch import materialize

# Laps that deviate from the baseline by more than this fraction had an incident after the first
# sector, which first-sector features cannot predict. They are excluded from training.
INCIDENT_SHARE = 0.02
# A driver effect is the mean residual of the driver's training laps, smoothed with a prior of
# ``DRIVER_EFFECT_PRIOR_LAPS`` zero-residual laps.
DRIVER_EFFECT_KEYS = {
    "habit": ["driver_code"],
    "habit_here": ["driver_code", "circuit_id"],
}
DRIVER_EFFECT_PRIOR_LAPS = 4


def predict_lap_time(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Train on all earlier seasons and predict lap times for the latest season.

    The baseline is the first-sector time multiplied by the circuit's median ratio of lap time to
    first-sector time. A ridge regression corrects it using the sector's relative pace, the speed
    at the end of the sector, and the driver's tendency to be quicker or slower over the rest of
    the lap. Any number of training laps is accepted; fewer laps mean stronger shrinkage.
    """
    usable_laps = materialize(with_circuit(_filter_usable_laps(laps), calendar, "left"))
    is_train = col("season") < lit(usable_laps.agg(F.max("season")).first()[0])
    residual = col("lap_time_seconds") / col("baseline_seconds") - 1
    label = when(is_train & (F.abs(residual) <= INCIDENT_SHARE), residual)
    labelled = materialize(
        _with_baseline(usable_laps, usable_laps.where(is_train)).withColumn(
            "label", label
        )
    )

    features_df = _with_driver_effects(labelled).withColumns(_build_features())
    correction = lit(0.0)
    train_df = materialize(features_df.where(isnotnull("label")))
    if not train_df.isEmpty():
        fitted = fit_linear(
            LinearRegression(regParam=1e-3), train_df, list(_build_features())
        )
        correction = _apply_shrinkage(fitted, train_df)
    predicted = col("baseline_seconds") * (
        1 + clip(correction, -INCIDENT_SHARE, INCIDENT_SHARE)
    )
    return features_df.where(~is_train).select(
        *LAP_KEY,
        "lap_time_seconds",
        "baseline_seconds",
        predicted.alias("predicted_seconds"),
    )


def _apply_shrinkage(fitted: Column, train_df: DataFrame) -> Column:
    """Centre the fitted values and apply James-Stein shrinkage.

    The mean is subtracted because the baseline already has the right median and the residuals are
    skewed. Shrinkage discounts the variance explained by chance: even on pure noise, each
    coefficient explains about 1/n of the variance of n laps.
    """
    num_laps, mean, label_var, residual_var = train_df.agg(
        count("*"), avg(fitted), var_pop("label"), var_pop(col("label") - fitted)
    ).first()
    explained_var = label_var - residual_var
    chance_var = len(_build_features()) * label_var / num_laps
    return (fitted - mean) * (
        1 - chance_var / explained_var if explained_var > chance_var else 0.0
    )


def _filter_usable_laps(laps: DataFrame) -> DataFrame:
    """Return accurately timed laps whose lap key appears exactly once."""
    return (
        with_group_totals(laps, LAP_KEY, listings=count("*"))
        .where((col("listings") == 1) & col("is_accurate"))
        .where((col("lap_time_seconds") > 0) & (col("sector1_seconds") > 0))
        .select(*LAP_KEY, "lap_time_seconds", "sector1_seconds", "speed_i1_kph")
    )


def _with_baseline(laps: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``baseline_seconds`` and per-circuit medians, computed from ``train_df`` only."""
    ratios = train_df.withColumn(
        "ratio", col("lap_time_seconds") / col("sector1_seconds")
    )
    sector_medians = ratios.groupBy("circuit_id").agg(
        percentile_approx("sector1_seconds", 0.5).alias("usual_seconds"),
        percentile_approx("speed_i1_kph", 0.5).alias("usual_kph"),
    )
    circuit_stats = exact_median(ratios, ["circuit_id"], "ratio", "ratio").join(
        sector_medians, "circuit_id"
    )
    pooled_ratios = ratios.withColumn("pool", isnotnull("ratio"))
    global_ratio = (
        exact_median(pooled_ratios, ["pool"], "ratio", "ratio").select("ratio").scalar()
    )
    return (
        join_by_group(laps, circuit_stats, ["circuit_id"], "left")
        .withColumn(
            "baseline_seconds", col("sector1_seconds") * coalesce("ratio", global_ratio)
        )
        .where(col("baseline_seconds").isNotNull())
    )


def _with_driver_effects(laps: DataFrame) -> DataFrame:
    """Add the ``DRIVER_EFFECT_KEYS`` columns using leave-one-out target encoding."""
    own_residual = coalesce("label", lit(0.0))
    own_count = isnotnull("label").cast("int")
    driver_effect = (col("misses") - own_residual) / (
        col("seen") - own_count + DRIVER_EFFECT_PRIOR_LAPS
    )
    result = laps
    for name, keys in DRIVER_EFFECT_KEYS.items():
        label_totals = laps.groupBy(*keys).agg(F.sum("label"), count("label"))
        joined = join_by_group(
            result, label_totals.toDF(*keys, "misses", "seen"), keys, "left"
        )
        result = joined.withColumn(name, driver_effect).drop("misses", "seen")
    return result


def _build_features() -> dict[str, Column]:
    log_time_ratio = log(col("sector1_seconds") / col("usual_seconds"))
    log_speed_ratio = log(safe_ratio(col("speed_i1_kph"), col("usual_kph")))
    return as_features(
        slightly_off_pace=clip(log_time_ratio, -0.02, 0.02),
        far_off_pace=clip(log_time_ratio, -0.3, 0.3),
        speed_for_its_pace=clip(log_speed_ratio + log_time_ratio, -0.1, 0.1),
        **{name: col(name) for name in DRIVER_EFFECT_KEYS},
    )
