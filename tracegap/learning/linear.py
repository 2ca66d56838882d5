"""Fit linear models with MLlib and return them as plain column expressions.

Scoring with an expression stays in whole-stage code generation and allocates no per-row vector.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit


def as_features(**columns: Column) -> dict[str, Column]:
    """Cast the columns to double and fill nulls with 0, so missing values don't drop rows."""
    return {
        name: coalesce(column.cast("double"), lit(0.0))
        for name, column in columns.items()
    }


def fit_linear(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[str],
) -> Column:
    """Fit to the ``label`` column and return the intercept plus the weighted sum of features."""
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = estimator.fit(assembled)
    terms = [
        float(weight) * col(name) for weight, name in zip(model.coefficients, features)
    ]
    return sum(terms, start=lit(model.intercept))


def fit_probability(
    estimator: LogisticRegression, train_df: DataFrame, features: Sequence[str]
) -> Column:
    """Fit to the ``label`` column and return the probability of the positive class."""
    return 1 / (1 + exp(-fit_linear(estimator, train_df, features)))
