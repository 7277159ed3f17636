"""Predict at arrival time whether a visit will be a bounce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.clock import hour_of_day
from dwellflow.models.holdout import holdout_start
from dwellflow.models.regression import fit_logistic
from dwellflow.operators.history import build_device_history, with_preceding_aggregates
from dwellflow.operators.records import filter_device_visits
from dwellflow.operators.running import RunningAggregate
from dwellflow.rules import STAY_LIMITS, StayLimits
from dwellflow.sources.scratch import materialize

# Pseudo-counts that smooth the bounce rate of devices with few previous visits.
_PRIOR_BOUNCES, _PRIOR_STAYS = 2, 4


def bounce_prediction(
    visits: DataFrame, days: int = 14, limits: StayLimits = STAY_LIMITS
) -> DataFrame:
    """Return the bounce ``probability`` and actual outcome (``bounced``) for each visit in the last ``days`` days.

    The model is a logistic regression on the hour of day and the outcomes of the device's previous visits.
    It is trained on the visits before this holdout period.
    """
    cutoff = holdout_start(filter_device_visits(visits), days) or 0
    outcomes = build_device_history(
        filter_device_visits(visits), "in_time", stay_time=F.max
    ).select(
        "mac",
        "block",
        "in_time",
        (F.col("stay_time") <= limits.bounce).alias("bounced"),
    )
    bounced = F.col("bounced")
    bounces = RunningAggregate.sum(bounced.cast("int"))
    stays = RunningAggregate.sum((~bounced).cast("int"))
    history = materialize(
        with_preceding_aggregates(
            outcomes, "in_time", earlier_bounces=bounces, earlier_stays=stays
        )
    )
    probability = fit_logistic(
        history.filter(F.col("in_time") < cutoff), _features(), bounced
    )
    return history.filter(F.col("in_time") >= cutoff).select(
        "mac", "in_time", bounced, probability.alias("probability")
    )


def _features() -> list[Column]:
    bounces = F.col("earlier_bounces")
    stays = F.col("earlier_stays")
    hour = hour_of_day("in_time")
    log_odds = (
        F.rint(10 * F.log((bounces + _PRIOR_BOUNCES) / (stays + _PRIOR_STAYS))) / 10
    )
    return [log_odds, bounces + stays == 0, *(hour == h for h in range(24))]
