"""Detect driver mistakes and sensor faults that rule-based checks miss."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    first,
    floor,
    greatest,
    lit,
    max_by,
    percentile,
    posexplode,
    rint,
    sqrt,
    struct,
    when,
)

from tracegap.functions.numeric import FLOAT_TOLERANCE, clip, relative_to, safe_ratio
from tracegap.keys import LAP_KEY
from tracegap.operators import running
from tracegap.operators.columns import drop_null_rows
from tracegap.operators.series import Series
from tracegap.operators.skew import join_by_group
from tracegap.plans import traces
from tracegap.plans.sessions import with_circuit
from tracegap.sources.scratch import materialize

# Number of position bins (the ``spot`` column) per lap, each about 20 m long.
NUM_POSITION_BINS = 250
POSITION_BIN_KEY = ["circuit_id", "spot"]
# The allowed variance doubles for a bin with only this many samples.
LOW_SAMPLE_THRESHOLD = 4


class Channel(NamedTuple):
    """A channel's column, maximum valid value, and minimum spread (even if all laps agree)."""

    column: str
    ceiling: float
    granted_spread: float


CHANNELS = {
    "speed": Channel("speed_kph", 400, 3),
    "throttle": Channel("throttle_pct", 100, 30),
    "brake": Channel("is_braking", 1, 0.35),
    "gear": Channel("gear", 10, 0.7),
    "rpm": Channel("rpm", 20_000, 500),
}
# Baseline percentiles come from a histogram with this many bins between 0 and the ceiling.
HISTOGRAM_BINS = 200

# In a normal distribution, the 10th and 90th percentiles are this many standard deviations apart.
INTERDECILE_RANGE_STDDEVS = 2.56
# The ratio of speed to baseline speed is clipped to this range so spikes don't skew a lap's pace.
PLAUSIBLE_PACE_RANGE = (0.5, 1.4)

# Inclusive anomaly thresholds for a lap's score and for a single sample's deviation.
ANOMALY_SCORE_THRESHOLD = 2.0
ANOMALY_DEVIATION_THRESHOLD = 3.0
# A lap on dry tyres below this fraction of the baseline speed is not considered a push lap.
OFF_PACE_RATIO = 0.8


def anomalous_traces(
    laps: DataFrame, samples: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Score every trace by how far it deviates from its circuit's baseline trace.

    Laps are aligned by relative position, so drift in a car's distance channel has no effect.
    A trace with an unknown circuit or zero distance is labelled ``not_scored``.

    A sample's deviation is its distance from the median of its position bin, in units of that
    bin's spread. Speed is first normalised by the lap's ``pace_ratio``, so a uniformly slow lap
    neither masks nor mimics a local loss. A channel's score is the fourth-power mean of its
    deviations, which is sensitive to both single outliers and sustained offsets. ``anomaly_score``
    is the highest channel score, ``worst_at_m`` locates that channel's largest deviation, and
    ``finding`` is a preliminary diagnosis.
    """
    lap_stats = traces.compute_lap_stats(traces.trace_samples(samples)).select(
        *LAP_KEY, "count", "lap_distance_m"
    )
    lap_stats = materialize(with_circuit(lap_stats, calendar, "left"))
    position = clip(relative_to(col("distance_m"), col("lap_distance_m")), 0, 1)
    binned = join_by_group(
        traces.trace_samples(samples), lap_stats, LAP_KEY, "left"
    ).withColumn("spot", floor(position * NUM_POSITION_BINS + FLOAT_TOLERANCE))
    deviations = _compute_deviations(
        join_by_group(binned, _compute_baseline_trace(binned), POSITION_BIN_KEY, "left")
    )
    sort_columns = traces.get_trace_sort_columns("speed_kph")
    scored = _score_laps(
        _normalise_speed_deviation(
            Series.of(deviations, LAP_KEY, sort_columns, lap_stats)
        )
    )
    lap_context = laps.groupBy(*LAP_KEY).agg(
        F.min("lap_time_seconds").alias("lap_time_seconds"),
        bool_or(col("compound").isin("INTERMEDIATE", "WET")).alias("on_rain_tyres"),
    )
    return scored.join(lap_context, LAP_KEY, "left").select(
        *LAP_KEY,
        "circuit_id",
        "samples",
        "lap_time_seconds",
        "pace_ratio",
        *[col(f"{name}.score").alias(f"{name}_score") for name in CHANNELS],
        col("worst.score").alias("anomaly_score"),
        col("worst.channel").alias("worst_channel"),
        col("worst.at_m").alias("worst_at_m"),
        _classify_anomaly().alias("finding"),
    )


def _compute_baseline_trace(binned: DataFrame) -> DataFrame:
    """Compute ``usual_<channel>`` per position bin as [p10, p50, p90, sample count]."""

    def quantise_channel(name: str) -> Column:
        column, ceiling, _ = CHANNELS[name]
        bin_width = ceiling / HISTOGRAM_BINS
        return (
            rint(clip(col(column).cast("double"), 0, ceiling) / bin_width) * bin_width
        )

    percentiles = percentile("value", [0.1, 0.5, 0.9], col("count"))
    return (
        drop_null_rows(binned, POSITION_BIN_KEY)
        .select(
            *POSITION_BIN_KEY,
            posexplode(array(*map(quantise_channel, CHANNELS))).alias(
                "channel", "value"
            ),
        )
        .groupBy(*POSITION_BIN_KEY, "channel", "value")
        .agg(count("value").alias("count"))
        .groupBy(*POSITION_BIN_KEY, "channel")
        .agg(array_append(percentiles, F.sum("count").cast("double")).alias("usual"))
        .groupBy(*POSITION_BIN_KEY)
        .pivot("channel", list(range(len(CHANNELS))))
        .agg(first("usual"))
        .toDF(*POSITION_BIN_KEY, *[f"usual_{name}" for name in CHANNELS])
    )


def _compute_deviations(samples: DataFrame) -> DataFrame:
    """Replace each channel with ``<channel>_deviation``, keeping the speed normalisation inputs."""

    def median(name: str) -> Column:
        return col(f"usual_{name}")[1]

    def spread(name: str) -> Column:
        baseline = col(f"usual_{name}")
        base_spread = (
            baseline[2] - baseline[0]
        ) / INTERDECILE_RANGE_STDDEVS + CHANNELS[name].granted_spread
        return base_spread * sqrt(
            1 + safe_ratio(lit(LOW_SAMPLE_THRESHOLD), baseline[3])
        )

    def deviation(name: str) -> Column:
        value = col(CHANNELS[name].column).cast("double")
        return ((value - median(name)) / spread(name)).alias(f"{name}_deviation")

    return samples.select(
        *LAP_KEY,
        "circuit_id",
        *traces.get_trace_sort_columns("speed_kph"),
        median("speed").alias("usual_kph"),
        spread("speed").alias("spread_kph"),
        ((col("speed_kph") <= 0) & (col("throttle_pct") > 50)).alias(
            "stands_on_throttle"
        ),
        *map(deviation, CHANNELS),
    )


def _normalise_speed_deviation(series: Series) -> Series:
    """Normalise ``speed_deviation`` by lap pace and add the 3-sample rolling minimum slowdown."""
    ratio = clip(safe_ratio(col("speed_kph"), col("usual_kph")), *PLAUSIBLE_PACE_RANGE)
    normalised_speed = col("speed_kph") / coalesce("pace_ratio", lit(1.0))
    return (
        series.running(
            ratio_sum=running.series_aggregate(F.sum, ratio),
            ratios=running.series_aggregate(F.sum, ratio.isNotNull().cast("int")),
        )
        .with_columns(pace_ratio=safe_ratio(col("ratio_sum"), col("ratios")))
        .with_columns(
            speed_deviation=(normalised_speed - col("usual_kph")) / col("spread_kph")
        )
        .running(
            earlier=running.lag("speed_deviation"),
            later=running.lead("speed_deviation"),
        )
        .with_columns(slow_for_a_while=-greatest("earlier", "speed_deviation", "later"))
    )


def _score_laps(series: Series) -> DataFrame:
    def score_channel(name: str) -> Column:
        magnitude = F.abs(f"{name}_deviation")
        score = F.pow(avg(magnitude * magnitude * magnitude * magnitude), 0.25)
        peak_distance_m = max_by("distance_m", magnitude)
        result = struct(
            score.alias("score"),
            lit(name).alias("channel"),
            peak_distance_m.alias("at_m"),
        )
        return when(score.isNotNull(), result)

    return series.aggregate(
        "circuit_id",
        samples=count("*"),
        pace_ratio=F.max("pace_ratio"),
        slow_for_a_while=F.max("slow_for_a_while"),
        contradicts_itself=bool_or("stands_on_throttle"),
        **{name: score_channel(name) for name in CHANNELS},
    ).withColumn("worst", greatest(*CHANNELS))


def _classify_anomaly() -> Column:
    """Classify a lap. Real slowdowns span several samples; other anomalies imply a sensor fault."""
    score = col("worst.score")
    on_rain_tyres = col("on_rain_tyres").eqNullSafe(True)
    return (
        when(score.isNull(), "not_scored")
        .when(
            col("contradicts_itself") & (score >= ANOMALY_SCORE_THRESHOLD),
            "sensor_fault",
        )
        .when((col("pace_ratio") < OFF_PACE_RATIO) & ~on_rain_tyres, "off_pace")
        .when(score < ANOMALY_SCORE_THRESHOLD, "ordinary")
        .when(col("slow_for_a_while") >= ANOMALY_DEVIATION_THRESHOLD, "driver_mistake")
        .otherwise("sensor_fault")
    )
