"""Identify visit types by fitting a log-normal mixture model to stay lengths."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.sources.scratch import ScratchFolder, materialize_with_metrics

INITIAL_STAYS = (180, 600, 1200)
MIN_LOG_STDDEV = 0.3
_SCHEMA = "component int, weight double, typical_stay double, log_spread double"


def stay_mixture(
    visits: DataFrame,
    initial_stays: Sequence[int] = INITIAL_STAYS,
    iterations: int = 30,
) -> DataFrame:
    """Return each component's ``weight``, median stay and log standard deviation, fitted by expectation-maximisation.

    One pass reduces the visits to an exact histogram of stay lengths; each iteration is one aggregation over it.
    """
    spark = visits.sparkSession
    counts = visits.filter(F.col("stay_time") > 0).groupBy("stay_time").count()
    stddevs = np.ones(len(initial_stays))
    weights = stddevs / len(stddevs)
    means = np.log(initial_stays)
    with ScratchFolder(spark, "histogram") as scratch:
        histogram, metrics = materialize_with_metrics(
            counts, scratch, length=F.count("*")
        )
        if not metrics["length"]:
            return spark.createDataFrame([], _SCHEMA)
        for _ in range(iterations):
            soft_counts, deviation_sums, squared_sums = _moments(
                histogram, weights, means, stddevs
            )
            divisor = np.where(soft_counts > 0, soft_counts, 1)
            shift = deviation_sums / divisor
            variance = np.maximum(squared_sums / divisor - shift**2, MIN_LOG_STDDEV**2)
            weights, means, stddevs = (
                soft_counts / soft_counts.sum(),
                means + shift,
                np.sqrt(variance),
            )
    components = np.arange(1, len(weights) + 1, dtype=np.int32)
    fitted_params = {
        "component": components,
        "weight": weights,
        "typical_stay": np.exp(means),
        "log_spread": stddevs,
    }
    return spark.createDataFrame(pa.table(fitted_params), _SCHEMA)


def _moments(
    histogram: DataFrame, weights: np.ndarray, means: np.ndarray, stddevs: np.ndarray
) -> np.ndarray:
    """Return each component's soft visit count and unnormalised first and second moments of log stay about its mean."""
    deviations = [F.log("stay_time") - mean for mean in means.tolist()]
    # Spark returns null for log(0), so a zero-weight component has a null log density and gets no responsibility.
    log_densities = {
        f"log_density_{index}": F.log(F.lit(weight / stddev))
        - (deviation / stddev) ** 2 / 2
        for index, (deviation, weight, stddev) in enumerate(
            zip(deviations, weights.tolist(), stddevs.tolist())
        )
    }
    densities = [
        F.zeroifnull(F.exp(F.col(name) - F.greatest(*log_densities, name)))
        for name in log_densities
    ]
    weighted = histogram.withColumns(log_densities).withColumn(
        "scale", F.col("count") / sum(densities)
    )
    sums = (
        F.sum(density * F.col("scale") * deviation**power)
        for power in range(3)
        for density, deviation in zip(densities, deviations)
    )
    return np.reshape(weighted.agg(*sums).first(), (3, -1))
