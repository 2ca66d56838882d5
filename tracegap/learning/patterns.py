"""Principal component analysis of where time is lost along each circuit."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_samp,
    get,
    lit,
    posexplode,
    sequence,
    transform,
)

from tracegap.plans import gaps
from tracegap.plans.comparison import TIME_RESAMPLER, LapComparison, is_pole_driver
from tracegap.plans.sessions import with_circuit

NUM_SEGMENTS = 20
NUM_COMPONENTS = 3

_RESULT_SCHEMA = (
    "circuit_id long, component int, profiles long, variance double, variance_share double, "
    "loadings array<double>"
)


def loss_patterns(comparison: LapComparison, calendar: DataFrame) -> DataFrame:
    """Return the top principal components of time lost to pole across 20 equal lap segments.

    Spark aggregates each circuit's covariance matrix entry by entry, so the cost of the
    eigendecomposition task is independent of the number of laps at the circuit.
    """
    roster = with_circuit(comparison.roster, calendar)
    end_deltas = transform(sequence(lit(1), lit(NUM_SEGMENTS)), gaps.delta_at)
    losses = transform(
        "ends", lambda delta, i: delta - coalesce(get("ends", i - 1), lit(0.0))
    )
    covariances = (
        comparison.against_pole(NUM_SEGMENTS, TIME_RESAMPLER, roster)
        .where(~is_pole_driver() & (col("first_index") <= 1))
        .withColumn("ends", end_deltas)
        .select("circuit_id", losses.alias("losses"))
        .select("*", posexplode("losses").alias("row", "row_loss"))
        .select(
            "*",
            posexplode(F.slice("losses", 1, col("row") + 1)).alias("column", "loss"),
        )
        .groupBy("circuit_id", "row", "column")
        .agg(
            count("*").alias("profiles"),
            covar_samp("row_loss", "loss").alias("covariance"),
        )
        .where(col("profiles") > NUM_COMPONENTS)
    )
    return covariances.groupBy("circuit_id").applyInPandas(
        _compute_principal_components, _RESULT_SCHEMA
    )


def _compute_principal_components(covariances: pd.DataFrame) -> pd.DataFrame:
    lower_triangle = np.zeros((NUM_SEGMENTS, NUM_SEGMENTS))
    lower_triangle[covariances["row"], covariances["column"]] = covariances[
        "covariance"
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(lower_triangle, UPLO="L")
    variances = eigenvalues[::-1][:NUM_COMPONENTS].clip(min=0)
    loadings = eigenvectors.T[::-1][:NUM_COMPONENTS]
    total_variance = np.trace(lower_triangle)
    return pd.DataFrame(
        {
            "circuit_id": covariances["circuit_id"].iloc[0],
            "component": range(1, NUM_COMPONENTS + 1),
            "profiles": covariances["profiles"].iloc[0],
            "variance": variances,
            "variance_share": variances / total_variance if total_variance else None,
            "loadings": [
                vector * np.sign(vector[np.abs(vector).argmax()]) for vector in loadings
            ],
        }
    )
