"""Conjugate gradient solver for linear systems with one unknown per DataFrame row.

Uses the recurrences of Chronopoulos and Gear (1989), which compute all dot products in a single
reduction. Each iteration therefore materializes its state to shared storage once and collects
three scalars from it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tracegap.sources.scratch import materialize


class NotConvergedError(RuntimeError):
    """Raised when an iterative fit does not converge to its tolerance."""


def solve_positive_definite(
    system_df: DataFrame,
    key: str,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Solve ``A x = b`` until no residual exceeds ``tolerance``, adding ``x`` as ``solution``.

    ``system_df`` has one row per ``key``, with ``b`` in ``right_side`` and the approximate diagonal
    of ``A`` (the Jacobi preconditioner) in ``diagonal``. ``matvec`` multiplies ``A`` by a vector,
    mapping rows of ``key`` and ``value`` to rows of ``key`` and ``product``.
    """
    residual = col("residual")
    value = col("value")
    product = col("product")
    zero_cols = {
        name: lit(0.0) for name in ("solution", "direction", "direction_product")
    }
    state_df = system_df.withColumns({"residual": col("right_side"), **zero_cols})
    gamma = alpha = float("inf")
    for _ in range(max_iterations + 1):
        preconditioned_df = state_df.withColumn("value", residual / col("diagonal"))
        state_df = materialize(
            preconditioned_df.join(matvec(preconditioned_df.select(key, value)), key)
        )
        max_residual, new_gamma, delta = state_df.agg(
            F.max(F.abs(residual)), F.sum(residual * value), F.sum(product * value)
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return state_df.select(*system_df.columns, "solution")

        beta, gamma = new_gamma / gamma, new_gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        direction = value + beta * col("direction")
        direction_product = product + beta * col("direction_product")
        state_df = state_df.withColumns(
            {
                "direction": direction,
                "direction_product": direction_product,
                "solution": col("solution") + alpha * direction,
                "residual": residual - alpha * direction_product,
            }
        ).drop("product")
    raise NotConvergedError(
        f"a residual of {max_residual:.3g} is left after {max_iterations} steps"
    )
