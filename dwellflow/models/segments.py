"""Segment customers by visit frequency, duration and timing."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.clock import is_weekend
from dwellflow.operators.records import deduplicate_device_visits
from dwellflow.rules import STAY_LIMITS, StayLimits
from dwellflow.sources.scratch import (
    ScratchFolder,
    materialize,
    materialize_with_metrics,
)

# Grid cell width in standard deviations. For training, devices in the same cell become one weighted point.
_GRID_CELL_SIZE = 0.1
# Features with a standard deviation below this are constant apart from rounding error.
_MIN_STDDEV = 1e-9
# K-means can converge to a poor local optimum, so keep the best of several runs.
_NUM_RESTARTS = 3


def device_segments(
    visits: DataFrame,
    num_segments: int = 5,
    seed: int = 0,
    limits: StayLimits = STAY_LIMITS,
) -> DataFrame:
    """Return each device's visit statistics and its k-means ``segment``.

    The clustering features are log visit count, log mean stay, bounce rate and share of weekend visits,
    each standardised across all devices.
    """
    device_stats = (
        deduplicate_device_visits(visits)
        .groupBy("mac")
        .agg(
            F.count("*").alias("visit_num"),
            F.avg("stay_time").alias("avg_stay_time"),
            F.avg((F.col("stay_time") <= limits.bounce).cast("int")).alias(
                "jump_share"
            ),
            F.avg(is_weekend("in_time").cast("int")).alias("weekend_share"),
        )
    )
    features = [
        F.log("visit_num"),
        F.log("avg_stay_time"),
        F.col("jump_share"),
        F.col("weekend_share"),
    ]
    means = F.array(*map(F.avg, features))
    stddevs = F.array(*map(F.stddev_pop, features))
    devices, metrics = materialize_with_metrics(
        device_stats, means=means, spreads=stddevs
    )
    scaled_features = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(features, metrics["means"], metrics["spreads"])
        if (stddev or 0) > _MIN_STDDEV
    ]
    segment = (
        _nearest_centroid(
            scaled_features,
            _fit_centroids(devices, scaled_features, num_segments, seed),
        )
        if scaled_features
        else F.lit(0)
    )
    return devices.withColumn("segment", segment)


def _fit_centroids(
    devices: DataFrame, features: list[Column], num_segments: int, seed: int
) -> list[list[float]]:
    """Fit k-means and return the sorted centroids, so that segments are numbered from rare to frequent visitors."""
    cells = (
        devices.groupBy(*(F.floor(feature / _GRID_CELL_SIZE) for feature in features))
        .agg(
            array_to_vector(F.array(*map(F.avg, features))).alias("features"),
            F.count("*").alias("device_num"),
        )
        .select("features", "device_num")
    )
    with ScratchFolder(devices.sparkSession, "cells") as scratch:
        train_df = materialize(cells, scratch)
        estimator = KMeans(k=num_segments, weightCol="device_num", maxIter=50, tol=0.01)
        models = [
            estimator.setSeed(seed + restart).fit(train_df)
            for restart in range(_NUM_RESTARTS)
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((x - c) * (x - c) for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
