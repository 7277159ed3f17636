"""Evaluate models on holdout data and check for leakage: changing only the holdout must not change the model."""

from __future__ import annotations

import math
from random import Random
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dwellflow.models.bounces import bounce_prediction
from dwellflow.models.forecast import hourly_arrivals_forecast
from dwellflow.models.holdout import holdout_start
from dwellflow.models.imputation import people_flow_imputation
from dwellflow.models.mixture import stay_mixture
from dwellflow.models.returns import return_prediction
from dwellflow.models.segments import device_segments
from dwellflow.queries.shared_sql import DEVICE_VISITS, day, floor_time
from dwellflow.sources.archive import read_table
from tests.support import rows

HOUR, DAY = 3600, 86400
FORTNIGHT_START = f"(SELECT {day('max(in_time)')} - 13 * 86400 FROM {DEVICE_VISITS})"


@pytest.fixture(scope="module")
def visits(spark, medium_archive):
    return read_table(spark, medium_archive, "visits")


def normalized_mse(predicted: pd.Series, actual: pd.Series) -> float:
    return ((predicted - actual.astype(float)) ** 2).mean() / actual.astype(float).var(
        ddof=0
    )


def collect_column_values(df, column: str, *sort_keys: str) -> list[float]:
    return [row[-1] for row in rows(df.select(*sort_keys, column))]


def test_return_prediction_beats_baseline_without_holdout_leakage(visits):
    result = return_prediction(visits)
    result_pdf = result.toPandas()
    assert normalized_mse(result_pdf.probability, result_pdf.returned) < 0.8

    in_holdout = F.col("in_time") >= holdout_start(visits, 14)
    masked_visits = visits.withColumn(
        "mac", F.when(in_holdout, F.concat("mac", F.lit("+"))).otherwise(F.col("mac"))
    )
    masked_result = return_prediction(masked_visits)
    assert collect_column_values(masked_result, "probability", "mac") == pytest.approx(
        collect_column_values(result, "probability", "mac")
    )


def test_bounce_prediction_beats_baseline_without_stay_time_leakage(visits):
    result = bounce_prediction(visits)
    result_pdf = result.toPandas()
    assert normalized_mse(result_pdf.probability, result_pdf.bounced) < 0.98

    in_holdout = (F.col("in_time") >= holdout_start(visits, 14)) & (
        F.col("stay_time") > 0
    )
    masked_result = bounce_prediction(
        visits.withColumn(
            "stay_time", F.when(in_holdout, 60).otherwise(F.col("stay_time"))
        )
    )
    first_probability = F.min_by("probability", "in_time").alias("first")
    original_scores, masked_scores = (
        collect_column_values(
            scored.groupBy("mac").agg(first_probability), "first", "mac"
        )
        for scored in (result, masked_result)
    )
    assert masked_scores == pytest.approx(original_scores)


def test_forecast_beats_mean_baseline_without_holdout_leakage(visits):
    result = hourly_arrivals_forecast(visits)
    cutoff = holdout_start(visits, 7)
    result_pdf = result.toPandas()
    train_count, first_time = (
        visits.where(F.col("in_time") < cutoff)
        .agg(F.count("*"), F.min("in_time"))
        .first()
    )
    baseline = train_count / (cutoff // HOUR - first_time // HOUR)
    assert (result_pdf.forecast - result_pdf.visit_num).abs().sum() < 0.6 * (
        baseline - result_pdf.visit_num
    ).abs().sum()

    doubled_result = hourly_arrivals_forecast(
        visits.union(visits.where(F.col("in_time") >= cutoff))
    )
    assert collect_column_values(
        doubled_result, "forecast", "hour_start"
    ) == pytest.approx(collect_column_values(result, "forecast", "hour_start"))


def test_flow_imputation_beats_baseline_without_holdout_leakage(
    spark, medium_archive, visits
):
    flow = read_table(spark, medium_archive, "people_flow")
    result = people_flow_imputation(visits, flow)
    holdout_pdf = result.where("held_out").dropna().toPandas()
    assert (
        len(holdout_pdf) > 1000
        and normalized_mse(holdout_pdf.estimate, holdout_pdf.flow_num) < 0.75
    )

    masked_result = people_flow_imputation(
        visits, flow.join(result.where("held_out"), "time", "left_anti")
    )
    np.testing.assert_allclose(
        collect_column_values(masked_result, "estimate", "time"),
        collect_column_values(result, "estimate", "time"),
        atol=1e-6,
    )


def test_segments_are_compact_and_devices_map_to_nearest_centroid(visits):
    segments_pdf = device_segments(visits).toPandas()
    features = np.column_stack(
        [
            np.log(segments_pdf[["visit_num", "avg_stay_time"]]),
            segments_pdf[["jump_share", "weekend_share"]],
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(features)), segments_pdf.segment].sum()
        <= 0.4 * (features**2).sum()
    )


def test_devices_with_identical_features_share_a_segment(frames):
    identical_visits = [(mac, 0, 60) for mac in "abc"]
    assert collect_column_values(
        device_segments(frames.visits(identical_visits)), "segment", "mac"
    ) == [0, 0, 0]
    assert collect_column_values(
        device_segments(frames.visits([*identical_visits, ("d", 0, 900)])),
        "segment",
        "mac",
    ) == [0, 0, 0, 1]


def reference_gaussian_mixture(stays: list[int]) -> list[tuple]:
    log_stays = [math.log(stay) for stay in stays if stay > 0]
    components = [(1 / 3, NormalDist(math.log(stay), 1)) for stay in (180, 600, 1200)]
    for _ in range(30):
        densities = [
            [weight * normal.pdf(value) for weight, normal in components]
            for value in log_stays
        ]
        components = []
        for responsibilities in zip(
            *([density / sum(row) for density in row] for row in densities)
        ):
            mean = np.average(log_stays, weights=responsibilities)
            stddev = (
                np.average((log_stays - mean) ** 2, weights=responsibilities) ** 0.5
            )
            components.append(
                (np.mean(responsibilities), NormalDist(mean, max(stddev, 0.3)))
            )
    return [
        (component_id, weight, math.exp(normal.mean), normal.stdev)
        for component_id, (weight, normal) in enumerate(components, 1)
    ]


def test_mixture_matches_reference_em_fit(frames):
    rng = Random(0)
    stays = [-60, 0, 400_000] + [
        int(rng.lognormvariate(rng.choice([4.5, 6, 8]), 0.5)) for _ in range(400)
    ]
    fitted = stay_mixture(frames.visits((None, 0, stay) for stay in stays))
    assert rows(fitted) == [
        pytest.approx(row) for row in reference_gaussian_mixture(stays)
    ]


def test_mixture_handles_one_or_no_positive_stays(frames):
    assert rows(stay_mixture(frames.visits([("a", 0, 60)]))) == [
        pytest.approx(row) for row in reference_gaussian_mixture([60])
    ]
    assert rows(stay_mixture(frames.visits([("a", 0, 0)]))) == []
