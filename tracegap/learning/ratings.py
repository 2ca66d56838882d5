"""Rate driver pace on a common scale, controlling for each session's track, weather and field."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log

from tracegap.keys import ENTRANT_KEY, SESSION_KEY
from tracegap.operators.skew import join_by_group
from tracegap.operators.solver import solve_positive_definite
from tracegap.plans import timing
from tracegap.sources.scratch import materialize


def driver_pace_ratings(
    laps: DataFrame, tolerance: float = 5e-8, max_iterations: int = 300
) -> DataFrame:
    """Rate drivers on a scale where 100 is average and one point is about 1% of lap time.

    ``100 * log(best time)`` is modelled as the driver's rating plus a session fixed effect, with a
    ridge penalty of 1 on the ratings. Each session effect is that session's mean residual after
    subtracting the ratings; substituting it gives a linear system in the ratings alone. The
    matrix's rows sum to 1 and its inverse is non-negative, so every rating is within ``tolerance``
    of the exact solution. Raises ``NotConvergedError`` if that tolerance is not reached.
    """
    log_times = materialize(
        timing.best_times(laps)
        .where(col("lap_time_seconds") > 0)
        .select(*ENTRANT_KEY, (100 * log("lap_time_seconds")).alias("value"))
    )
    entrants = log_times.select(*ENTRANT_KEY)

    def sum_session_deviations(df: DataFrame) -> DataFrame:
        """Sum each driver's deviations from their session means."""
        session_means = df.groupBy(*SESSION_KEY).agg(avg("value").alias("level"))
        return (
            join_by_group(df, session_means, SESSION_KEY)
            .groupBy("driver_code")
            .agg(
                count("*").alias("sessions"),
                F.max("value").alias("value"),
                F.sum(col("value") - col("level")).alias("excess"),
            )
        )

    def matvec(ratings: DataFrame) -> DataFrame:
        drivers = sum_session_deviations(
            join_by_group(entrants, ratings, ["driver_code"])
        )
        return drivers.select(
            "driver_code", (col("value") + col("excess")).alias("product")
        )

    system = sum_session_deviations(log_times).select(
        "driver_code",
        "sessions",
        col("excess").alias("right_side"),
        (col("sessions") + 1).alias("diagonal"),
    )
    solution = solve_positive_definite(
        system, "driver_code", matvec, tolerance, max_iterations
    )
    return solution.select(
        "driver_code", "sessions", (100 + col("solution")).alias("pace_index")
    )
