"""Estimate the effects of track evolution, tyre age and compound on lap time."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, log, pandas_udf
from pyspark.sql.types import StructType

from tracegap.keys import ENTRANT_KEY
from tracegap.operators.columns import all_not_null
from tracegap.operators.skew import with_group_totals
from tracegap.plans import timing
from tracegap.sources.schemas import DOUBLE, fields

DRY_COMPOUNDS = ["SOFT", "MEDIUM", "HARD"]
# Laps slower than this multiple of the driver's best time are not considered push laps.
PUSH_LAP_LIMIT = 1.07
RIDGE_PENALTY = 0.001

FIT_SCHEMA = StructType(
    fields(
        pct_per_hour=DOUBLE,
        pct_per_tyre_lap=DOUBLE,
        pct_medium=DOUBLE,
        pct_hard=DOUBLE,
        rmse_pct=DOUBLE,
    )
)


def track_evolution_fit(laps: DataFrame) -> DataFrame:
    """Fit the percent change in lap time per session hour, tyre lap and compound, by season.

    Each variable is centred on its mean per session and driver, which removes track, car and driver
    fixed effects. Spark aggregates the cross products, leaving one 4x4 linear system per season.
    """
    lap_time = col("lap_time_seconds")
    variables = {
        "hours": col("lap_start_time_seconds") / 3600,
        "tyre_laps": col("tyre_life_laps"),
        "on_medium": (col("compound") == "MEDIUM").cast("double"),
        "on_hard": (col("compound") == "HARD").cast("double"),
        "target": 100 * log(lap_time),
    }
    push_laps = (
        with_group_totals(timing.timed_laps(laps), ENTRANT_KEY, best=F.min(lap_time))
        .where((lap_time > 0) & (lap_time <= PUSH_LAP_LIMIT * col("best")))
        .where(all_not_null(["lap_start_time_seconds", "tyre_life_laps"]))
        .where(col("compound").isin(DRY_COMPOUNDS))
    )
    means = {f"mean_{name}": avg(value) for name, value in variables.items()}
    centred = with_group_totals(push_laps, ENTRANT_KEY, **means).withColumns(
        {name: value - col(f"mean_{name}") for name, value in variables.items()}
    )
    moments = array(*[F.sum(col(a) * col(b)) for a, b in product(variables, repeat=2)])
    return (
        centred.groupBy("season")
        .agg(count("*").alias("lap_rows"), moments.alias("moments"))
        .withColumn("fit", _fit_ridge("moments", "lap_rows"))
        .select("season", "lap_rows", "fit.*")
    )


@pandas_udf(FIT_SCHEMA)
def _fit_ridge(moments: pd.Series, row_counts: pd.Series) -> pd.DataFrame:
    """Return ridge coefficients and RMSE from the Gram matrix of four features, then the target."""
    fits = []
    for flat_gram, row_count in zip(moments, row_counts):
        gram = np.reshape(flat_gram, (5, 5))
        coefficients = np.linalg.solve(
            gram[:4, :4] + RIDGE_PENALTY * np.eye(4), gram[:4, 4]
        )
        residual_weights = np.append(coefficients, -1.0)
        fits.append(
            [
                *coefficients,
                np.sqrt(
                    max(residual_weights @ gram @ residual_weights, 0.0) / row_count
                ),
            ]
        )
    return pd.DataFrame(fits, columns=FIT_SCHEMA.names)
