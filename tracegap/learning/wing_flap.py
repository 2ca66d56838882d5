"""Impute the wing flap (DRS) channel, which the provider does not always send."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log, when

from tracegap.functions.numeric import bucket_start, clip
from tracegap.keys import LAP_KEY, SESSION_KEY
from tracegap.learning.linear import as_features, fit_probability
from tracegap.operators import running
from tracegap.operators.skew import join_by_group
from tracegap.plans import traces
from tracegap.plans.sessions import with_circuit
from tracegap.sources.scratch import materialize

POSITION_BIN_M = 25
POSITION_BIN_KEY = ["circuit_id", "spot"]


def impute_drs(samples: DataFrame, calendar: DataFrame) -> DataFrame:
    """Predict the probability that DRS is open for unlabelled samples and the held-out last season.

    DRS may only open in fixed zones on long straights, and it only helps at full throttle. A
    logistic regression combines the historical odds of it being open in each position bin with
    throttle, brake, speed and straight length, which also generalise to unseen circuits. The model
    is trained on distinct combinations of binned inputs weighted by count, so the training set
    does not grow with the number of samples.
    """
    label = col("drs_open")
    braking_point = when(col("is_braking"), col("distance_m"))
    binned_samples = materialize(
        traces.build_trace_series(samples, "drs")
        .running(
            sample_index=running.row_number(),
            braked_at_m=running.last_before(braking_point),
            brakes_at_m=running.first_after(braking_point),
        )
        .with_columns(
            drs_open=col("drs") >= traces.DRS_OPEN_CODE, **_discretise_inputs()
        )
        .rows()
        .select(*LAP_KEY, "sample_index", label, *_discretise_inputs())
    )
    labelled = binned_samples.where(label.isNotNull())
    held_out_season = lit(labelled.agg(F.max("season")).first()[0])
    training = materialize(
        labelled.where(col("season") < held_out_season)
        .groupBy(*SESSION_KEY, *_discretise_inputs(), label)
        .count()
        .transform(with_circuit, calendar, "left")
        .groupBy("circuit_id", *_discretise_inputs(), label)
        .agg(F.sum("count").alias("weight"))
    )
    to_score = binned_samples.where(label.isNull() | (col("season") == held_out_season))
    scored = _predict_open_probability(
        with_circuit(to_score, calendar, "left"), training
    )
    return scored.select(*LAP_KEY, "sample_index", label, "open_probability")


def _discretise_inputs() -> dict[str, Column]:
    """Return the binned model inputs. Outliers are clipped and nulls are preserved."""
    straight_m = col("brakes_at_m") - col("braked_at_m")
    return {
        "spot": floor(col("distance_m") / POSITION_BIN_M),
        "straight_band": bucket_start(clip(straight_m, 0, 600), 150),
        "speed_band": bucket_start(clip(col("speed_kph"), 0, 360), 40),
        "throttle_band": bucket_start(clip(col("throttle_pct"), 0, 100), 32),
        "is_braking": col("is_braking"),
    }


def _build_features() -> dict[str, Column]:
    speed = col("speed_band") / 180 - 1
    throttle = col("throttle_band") / 48 - 1
    return as_features(
        zone_odds=log((10 * col("seen_open") + 1) / (col("seen_shut") + 1)),
        straight=col("straight_band") / 600,
        long_straight=col("straight_band") >= 300,
        speed=speed,
        speed_squared=speed * speed,
        throttle=throttle,
        flat_out=throttle == 1,
        throttle_unknown=throttle.isNull(),
        braking=col("is_braking"),
    )


def _predict_open_probability(samples: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``open_probability``, using a smoothed base rate if the training data lacks a class."""
    is_open = col("drs_open").cast("int")
    class_count_aggs = [
        F.sum(col("weight") * is_open).alias("seen_open"),
        F.sum(col("weight") * (1 - is_open)).alias("seen_shut"),
    ]
    open_count, closed_count = training.agg(*class_count_aggs).fillna(0).first()
    if not (open_count and closed_count):
        base_rate = (open_count + 1) / (open_count + closed_count + 2)
        return samples.withColumn("open_probability", lit(base_rate))

    bin_counts = training.groupBy(*POSITION_BIN_KEY).agg(*class_count_aggs)

    def with_features(df: DataFrame) -> DataFrame:
        return join_by_group(df, bin_counts, POSITION_BIN_KEY, "left").withColumns(
            _build_features()
        )

    estimator = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
    examples = with_features(training).withColumn("label", is_open)
    probability = fit_probability(estimator, examples, list(_build_features()))
    return with_features(samples).withColumn("open_probability", probability)
