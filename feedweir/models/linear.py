"""Fit linear models with Spark ML and return them as column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from feedweir.cluster import materialize_with_metrics

# Minimal L2 regularization to keep the fit stable with constant or collinear features.
_RIDGE_PENALTY = 1e-4


def with_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble numeric columns, which must not contain nulls, into a ``features`` vector column."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a linear regression and return its prediction column, or 0 without training data."""
    examples, constant_label = _prepare_training_data(train_df, feature_cols, label)
    if constant_label is not None:
        return lit(constant_label)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples)
    return _weighted_sum(feature_cols, model.coefficients, model.intercept)


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression and return P(``label`` is true), or 0 without training data."""
    examples, constant_label = _prepare_training_data(train_df, feature_cols, label)
    if constant_label is not None:
        return lit(constant_label)
    model = LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=30, tol=1e-4).fit(
        examples
    )
    return 1 / (
        1 + exp(-_weighted_sum(feature_cols, model.coefficients, model.intercept))
    )


def _prepare_training_data(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> tuple[DataFrame, float | None]:
    """Return materialized examples and their constant label (0 if empty, None if labels vary)."""
    df, label_range = materialize_with_metrics(
        train_df.select(*feature_cols, label.cast("double").alias("label")),
        low=F.min("label"),
        high=F.max("label"),
    )
    constant_label = (
        (label_range["low"] or 0.0)
        if label_range["low"] == label_range["high"]
        else None
    )
    return with_features(df, feature_cols), constant_label


def _weighted_sum(
    feature_cols: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = (col(name) * float(weight) for name, weight in zip(feature_cols, weights))
    return sum(terms, lit(float(intercept)))
