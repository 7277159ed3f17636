"""Fit MLlib regression models and return them as column expressions, so that scoring is plain Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.columns import total
from dwellflow.sources.scratch import ScratchFolder, materialize_with_metrics

# A small ridge penalty keeps the fit well defined with collinear features or few training examples.
_REG_PARAM = 1e-3


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability of the boolean ``label`` as an expression on ``features``.

    Identical examples are first aggregated into one weighted row, so with low-cardinality features the
    cost per iteration is independent of the input size.
    """
    weighted = train_df.groupBy(
        _to_feature_array(features), label.cast("double").alias("label")
    ).count()
    with ScratchFolder(train_df.sparkSession, "examples") as scratch:
        materialized, counts = materialize_with_metrics(
            weighted,
            scratch,
            all=total("count"),
            positive=total(F.col("count") * F.col("label")),
        )
        if counts["positive"] in (0, counts["all"]):
            return F.lit((counts["positive"] + 1) / (counts["all"] + 2))
        estimator = LogisticRegression(weightCol="count", regParam=_REG_PARAM, tol=1e-4)
        model = estimator.fit(
            materialized.withColumn("features", array_to_vector("features"))
        )
    return 1 / (
        1 + F.exp(-_linear_predictor(model.intercept, model.coefficients, features))
    )


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear regression and return the predicted ``label`` as an expression; 0 if ``train_df`` is empty."""
    labelled = train_df.select(
        _to_feature_array(features), label.cast("double").alias("label")
    )
    with ScratchFolder(train_df.sparkSession, "examples") as scratch:
        materialized, label_range = materialize_with_metrics(
            labelled, scratch, least=F.min("label"), greatest=F.max("label")
        )
        if label_range["least"] == label_range["greatest"]:
            return F.lit(label_range["least"] or 0.0)
        estimator = LinearRegression(solver="normal", regParam=_REG_PARAM)
        model = estimator.fit(
            materialized.withColumn("features", array_to_vector("features"))
        )
    return _linear_predictor(model.intercept, model.coefficients, features)


def _to_feature_array(features: Sequence[Column]) -> Column:
    return F.array(*(feature.cast("double") for feature in features)).alias("features")


def _linear_predictor(
    intercept: float, weights: Sequence[float], features: Sequence[Column]
) -> Column:
    return sum(
        (
            float(weight) * feature.cast("double")
            for weight, feature in zip(weights, features)
        ),
        F.lit(intercept),
    )
