"""Dynamic time warping (DTW) as a pandas UDF, since Spark SQL cannot express it efficiently."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def warping_cost(a: Column, b: Column, band: int) -> Column:
    """Return the minimum sum of absolute differences over a warping path between two arrays.

    Both arrays in a row must have the same length and no nulls. The path may deviate up to ``band``
    positions from the diagonal, so a band of 0 gives the L1 distance. Empty arrays give null.
    """

    @pandas_udf(DoubleType())
    def cost(left: pd.Series, right: pd.Series) -> pd.Series:
        lengths = left.map(len).to_numpy(dtype=int)
        return pd.Series(
            _compute_banded_costs(
                _pad_to_matrix(left, lengths),
                _pad_to_matrix(right, lengths),
                lengths,
                band,
            )
        )

    return cost(a, b)


def _pad_to_matrix(arrays: pd.Series, lengths: np.ndarray) -> np.ndarray:
    """Stack the arrays as the columns of a zero-padded matrix."""
    matrix = np.zeros((lengths.max(initial=0), len(lengths)))
    for column, values in enumerate(arrays):
        matrix[: len(values), column] = values
    return matrix


def _compute_banded_costs(
    a: np.ndarray, b: np.ndarray, lengths: np.ndarray, band: int
) -> np.ndarray:
    """Fill the banded cost matrix row by row, vectorized over all pairs in the batch.

    Slot ``s`` of row ``j`` is cell ``(j, j + s - centre)``. The outermost slots stay infinite.
    """
    centre = band + 1
    costs = np.full(len(lengths), np.nan)
    prev_row = np.full((2 * centre + 1, len(lengths)), np.inf)
    prev_row[centre] = 0.0
    for j in range(len(a)):
        row = np.full_like(prev_row, np.inf)
        for k in range(max(j - band, 0), min(j + band + 1, len(b))):
            slot = k - j + centre
            min_cost = np.minimum(
                np.minimum(prev_row[slot], prev_row[slot + 1]), row[slot - 1]
            )
            row[slot] = min_cost + np.abs(a[j] - b[k])
        is_last_row = lengths == j + 1
        costs[is_last_row] = row[centre, is_last_row]
        prev_row = row
    return costs
