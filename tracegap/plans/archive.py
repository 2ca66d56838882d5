"""Archive-wide summaries: speed quantiles, counts, fingerprints and simplified traces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tracegap.functions.numeric import bucket_start
from tracegap.keys import LAP_KEY, SESSION_KEY
from tracegap.operators import running
from tracegap.operators.columns import all_not_null, union_all
from tracegap.operators.fingerprint import fingerprint_groups
from tracegap.operators.simplify import simplify_series
from tracegap.plans import traces
from tracegap.plans.gaps import SEGMENT_WIDTH_M
from tracegap.plans.sessions import with_circuit

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000
# Log2 of the HyperLogLog bucket count, giving a standard error of about 0.8 percent.
SKETCH_BITS = 14

_DISTINCT_COUNT_KEYS = {
    "sessions": SESSION_KEY,
    "drivers": ["driver_code"],
    "sampled_laps": LAP_KEY,
}


def compute_speed_envelope(samples: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute p10, p50 and p90 speed per circuit segment, using mergeable quantile sketches.

    Samples whose distance overflows the segment index are counted under a null segment.
    """
    percentiles = [10, 50, 90]
    valid_df = samples.where(col("speed_kph").isNotNull() & (col("distance_m") >= 0))
    segment = bucket_start(col("distance_m"), SEGMENT_WIDTH_M).alias("segment_start_m")
    speeds = percentile_approx(
        "speed_kph", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        with_circuit(valid_df, calendar)
        .groupBy("circuit_id", segment)
        .agg(count("*").alias("samples"), speeds.alias("speeds"))
        .withColumns({f"p{p}_kph": col("speeds")[i] for i, p in enumerate(percentiles)})
        .drop("speeds")
    )


def build_season_sketches(samples: DataFrame) -> DataFrame:
    """Build one bounded-size row per season: a row count and an HLL sketch per distinct count."""
    return samples.groupBy("season").agg(
        count("*").alias("sample_rows"),
        *[
            hll_sketch_agg(when(all_not_null(key), xxhash64(*key)), SKETCH_BITS).alias(
                name
            )
            for name, key in _DISTINCT_COUNT_KEYS.items()
        ],
    )


def estimate_counts(sketches: DataFrame) -> DataFrame:
    """Estimate the counts per season, and for ``all`` seasons by merging their sketches."""
    agg_exprs = [
        F.sum("sample_rows").alias("sample_rows"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_KEYS
        ],
    ]
    seasons_df = sketches.groupBy(col("season").cast("string").alias("scope")).agg(
        *agg_exprs
    )
    return seasons_df.unionByName(
        sketches.agg(lit("all").alias("scope"), *agg_exprs)
    ).fillna(0)


def compute_session_fingerprints(
    raw_laps: DataFrame, raw_telemetry: DataFrame
) -> DataFrame:
    """Fingerprint each session of each raw table, to verify that a rerun wrote the same rows."""
    return union_all(
        fingerprint_groups(df, SESSION_KEY).select(lit(kind).alias("kind"), "*")
        for kind, df in {"laps": raw_laps, "telemetry": raw_telemetry}.items()
    )


def simplify_traces(samples: DataFrame, tolerance_m: float = 2.0) -> DataFrame:
    """Reduce each trace to the fewest points that reconstruct its distance within ``tolerance_m``.

    Samples with the same elapsed time are deduplicated, keeping the greatest distance.
    """
    points = (
        traces.build_trace_series(samples, "distance_m", copies_matter=False)
        .running(next_seconds=running.lead("elapsed_seconds"))
        .where(~col("next_seconds").eqNullSafe(col("elapsed_seconds")))
    )
    simplified_df = simplify_series(
        points, "elapsed_seconds", "distance_m", tolerance_m
    )
    return simplified_df.withColumnRenamed("series_points", "trace_points")
