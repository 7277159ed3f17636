"""Link the MAC addresses of a phone that rotates its address on a timer during a visit.

The log contains only addresses and timestamps, so linkage is probabilistic: a private address stops
transmitting just as its rotation period expires, and a new one appears with the same transmission interval.
Each candidate handover is scored against the background rate of such addresses in that hour, and then
against all competing candidates. The busier the venue, the fewer handovers can be resolved; the affected
addresses are reported as ambiguous, so that device counts come with a count of unresolved addresses.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.addresses import is_private_mac
from dwellflow.functions.clock import HOUR, MINUTE, bucket_index, floor_to
from dwellflow.operators.components import connected_components
from dwellflow.operators.joins import broadcast_if_small, join_back
from dwellflow.operators.tally import union_by_name
from dwellflow.operators.visits import stay_length
from dwellflow.reports.devices import device_directory
from dwellflow.rules import VISIT_RULE, VisitRule
from dwellflow.sources.scratch import ScratchFolder, materialize, low_disk_usage

LINKED = "linked"
AMBIGUOUS = "ambiguous"
NO_CANDIDATE = "no_candidate"
LONG_LIVED = "long_lived"
MIN_CONFIDENCE = 0.6

SHORTEST_PERIOD = 3 * MINUTE
USUAL_PERIOD = 10 * MINUTE
LONGEST_PERIOD = 2 * HOUR
# Minimum drop in the lifetime histogram, in standard deviations, for it to count as the rotation period.
_MIN_DROP_RATIO = 3

# Standard deviations, on a natural log scale, of a single pause around a phone's pace (its mean interval
# between sightings) and of the drift in that pace between addresses.
_PAUSE_SPREAD, _PACE_DRIFT = 0.4, 0.1
# Log paces are quantised to a step well below their uncertainty, then grouped into bands for the blocked join.
_PACE_STEP, _STEPS_PER_BAND = 0.1, 10
# Sentinel band for addresses seen only once. It is not adjacent to any other band.
_UNKNOWN_PACE = -2
# Prior odds that a phone is still present after its address has lasted the full period.
_CONTINUATION_PRIOR_ODDS = 1.0

# The columns, on either endpoint, that fully determine a handover's score.
_FEATURE_COLUMNS = ["is_end", "time", "pace_step", "pauses"]


def link_rotating_addresses(
    detections: DataFrame,
    period: int | None = None,
    rule: VisitRule = VISIT_RULE,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return one row per private address with its chain's first address (``device_mac``) and the chain's visit.

    ``status`` is "linked", "ambiguous" (it has candidate handovers, but none reaches ``min_confidence``),
    "no_candidate", or "long_lived" (it outlasts the period). ``confidence`` is the score of its best handover.
    ``period`` is the address rotation period. ``period_source`` is "given", "detected" (estimated from the
    log), or "assumed" (the ten-minute default, used when no period is detected).
    """
    if not 0.5 < min_confidence <= 1:
        raise ValueError(
            f"min_confidence must exceed 0.5, or an address could get two successors: {min_confidence}"
        )
    spark = detections.sparkSession
    max_pause = 2 * rule.slot
    directory = device_directory(detections).select(
        "mac", "first_time", "last_time", "second_num"
    )
    with low_disk_usage(spark), ScratchFolder(spark, "rotation") as scratch:
        addresses = materialize(directory.filter(is_private_mac("mac")), scratch)
        period, period_source = (
            (period, "given") if period else _estimate_rotation_period(addresses)
        )
        is_short_lived = _is_successor_candidate(period)
        is_timed_out = _is_predecessor_candidate(period, max_pause)
        predecessors = _with_endpoint_features(
            addresses.filter(is_timed_out), is_end=True
        )
        endpoints = union_by_name(
            predecessors,
            _with_endpoint_features(addresses.filter(is_short_lived), is_end=False),
        )
        best_handovers = _select_best_handovers(
            endpoints, period, max_pause, min_confidence, scratch
        )
        short_lived = union_by_name(
            _with_confidence(predecessors, best_handovers, "as_old"),
            addresses.filter(is_short_lived & ~is_timed_out),
        )
        scored = _with_confidence(
            _with_endpoint_features(short_lived, is_end=False), best_handovers, "as_new"
        )
        members = materialize(
            union_by_name(scored, addresses.filter(~is_short_lived))
            .select(
                "mac",
                "first_time",
                "last_time",
                F.greatest("as_old", "as_new").alias("confidence"),
            )
            .join(
                broadcast_if_small(
                    _build_address_chains(endpoints, best_handovers, scratch), scratch
                ),
                "mac",
                "left",
            )
        )
    status = (
        F.when(F.col("chain_mac").isNotNull(), LINKED)
        .when(F.col("confidence").isNotNull(), AMBIGUOUS)
        .when(is_short_lived, NO_CANDIDATE)
        .otherwise(LONG_LIVED)
    )
    linked = members.select(
        "mac",
        "first_time",
        "last_time",
        *_chain_visit_columns(rule),
        status.alias("status"),
        "confidence",
    )
    return linked.withColumns(
        {"period": F.lit(period), "period_source": F.lit(period_source)}
    )


def with_linked_addresses(detections: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each linked address in ``detections`` with its ``device_mac``, for use in downstream reports."""
    mac_mapping = links.filter(F.col("mac") != F.col("device_mac")).select(
        "mac", "device_mac"
    )
    linked = detections.join(broadcast_if_small(mac_mapping), "mac", "left")
    return linked.withColumn("mac", F.coalesce("device_mac", "mac")).select(
        *detections.columns
    )


def _estimate_rotation_period(addresses: DataFrame) -> tuple[int, str]:
    """Return (period, source) from the most significant drop in the per-minute histogram of address lifetimes.

    Falls back to ``USUAL_PERIOD`` if no drop is significant.
    """
    lifetimes = addresses.filter(_address_lifetime() < LONGEST_PERIOD + MINUTE).groupBy(
        floor_to(_address_lifetime(), MINUTE)
    )
    histogram = dict(lifetimes.count().collect())

    def drop_score(period: int) -> float:
        before = histogram.get(period - MINUTE, 0)
        after = histogram.get(period, 0)
        return (before - after) / (before + after + 1) ** 0.5

    best_period = max(
        range(SHORTEST_PERIOD, LONGEST_PERIOD + 1, MINUTE), key=drop_score
    )
    return (
        (best_period, "detected")
        if drop_score(best_period) >= _MIN_DROP_RATIO
        else (USUAL_PERIOD, "assumed")
    )


def _address_lifetime() -> Column:
    return F.try_subtract("last_time", "first_time")


def _mean_sighting_interval() -> Column:
    """Return the mean interval between an address's sightings, or null if it was seen only once."""
    return F.try_divide(_address_lifetime(), F.col("second_num") - 1)


def _is_successor_candidate(period: int) -> Column:
    """Return whether an address may be a successor: its lifetime does not exceed the period."""
    return F.coalesce(_address_lifetime() <= period, F.lit(False))


def _is_predecessor_candidate(period: int, max_pause: int) -> Column:
    """Return whether an address may have a successor: it stopped transmitting as the period expired."""
    reaches_period = (
        _address_lifetime() + F.least(2 * _mean_sighting_interval(), F.lit(max_pause))
        >= period
    )
    return _is_successor_candidate(period) & (F.col("second_num") > 1) & reaches_period


def _with_endpoint_features(addresses: DataFrame, is_end: bool) -> DataFrame:
    """Add each address's end or start time, its quantised log pace, and the bucketed count of pauses behind it."""
    pause_count = F.col("second_num") - 1
    pace_step = F.round(F.log(_mean_sighting_interval()) / _PACE_STEP).cast("int")
    bucketed_pause_count = F.least(2 ** F.floor(F.log2(pause_count)), F.lit(16)).cast(
        "int"
    )
    return addresses.withColumns(
        {
            "is_end": F.lit(is_end),
            "time": F.col("last_time" if is_end else "first_time"),
            "pace_step": F.when(pause_count > 0, pace_step).otherwise(
                _UNKNOWN_PACE * _STEPS_PER_BAND
            ),
            "pauses": F.when(pause_count > 0, bucketed_pause_count).otherwise(0),
        }
    )


def _select_best_handovers(
    endpoints: DataFrame,
    period: int,
    max_pause: int,
    min_confidence: float,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return each feature combination that has a candidate handover, with the ``confidence`` of its best one.

    If that reaches ``min_confidence``, both endpoints get the same ``handover`` ID. Addresses with identical features
    are grouped into a pool and scored once. In a crowd the candidate pairs outnumber the sightings, so they are never
    materialised or shuffled: they are generated once to sum the odds of all competitors, and again to pick the best.
    """
    feature_counts = endpoints.groupBy(*_FEATURE_COLUMNS).agg(F.count("*").alias("num"))
    pools = materialize(
        feature_counts.withColumn("pool", F.monotonically_increasing_id()), scratch
    )
    pools_with_rate = _with_background_rate(
        pools.withColumn("band", bucket_index("pace_step", _STEPS_PER_BAND)), scratch
    )

    odds = F.col("odds")
    weighted_odds = _find_candidate_handovers(
        pools_with_rate, period, max_pause
    ).select(
        "old_pool",
        "new_pool",
        (odds * F.col("new.num")).alias("of_old"),
        (odds * F.col("old.num")).alias("of_new"),
    )
    total_odds = F.when(F.col("old_pool").isNotNull(), F.sum("of_old")).otherwise(
        F.sum("of_new")
    )
    pools_with_odds = materialize(
        pools_with_rate.join(
            _aggregate_by_pool(weighted_odds, all_odds=total_odds), "pool"
        ),
        scratch,
    )

    confidence = odds / (1 + F.col("old.all_odds") + F.col("new.all_odds") - odds)
    handovers = _find_candidate_handovers(pools_with_odds, period, max_pause)
    best_per_pool = _aggregate_by_pool(
        handovers.select(
            "old_pool",
            "new_pool",
            confidence.alias("confidence"),
            F.col("old.pool").alias("handover"),
        ),
        confidence=F.max("confidence"),
        handover=F.max(
            F.when(F.col("confidence") >= min_confidence, F.col("handover"))
        ),
    )
    return materialize(
        pools.join(best_per_pool, "pool").select(
            *_FEATURE_COLUMNS, "confidence", "handover"
        ),
        scratch,
    )


def _find_candidate_handovers(
    pools: DataFrame, period: int, max_pause: int
) -> DataFrame:
    """Pair predecessor (``old``) and successor (``new``) pools, with the ``odds`` of a true versus a chance match.

    The join is blocked by time and pace. Regardless of crowd size, each second has at most a few hundred distinct
    feature combinations, so the number of pairs per pool is bounded without dropping any address.
    """
    blocked = pools.withColumn("block", bucket_index("time", max_pause))
    block = F.col("block")
    band = F.col("band")
    pause = F.col("new.time") - F.col("old.time")
    predecessors = (
        blocked.filter("is_end")
        .withColumn("block", F.explode(F.array(block, block + 1)))
        .withColumn(
            "band", F.explode(F.array(band - 1, band, band + 1, F.lit(_UNKNOWN_PACE)))
        )
    )
    # Force a sort-merge join: Spark would decide whether to broadcast the predecessors from their pre-explode size.
    pairs = (
        predecessors.hint("merge")
        .alias("old")
        .join(blocked.filter("not is_end").alias("new"), ["block", "band"])
    )
    odds = (
        _CONTINUATION_PRIOR_ODDS
        * _successor_likelihood(pause, period)
        / F.col("new.chance_rate")
    )
    return pairs.filter(pause.between(1, max_pause)).select(
        "*",
        F.col("old.pool").alias("old_pool"),
        F.col("new.pool").alias("new_pool"),
        odds.alias("odds"),
    )


def _aggregate_by_pool(handovers: DataFrame, **agg_exprs: Column) -> DataFrame:
    """Aggregate handovers per ``pool``, using grouping sets to cover the old and new sides in one pass."""
    grouped = handovers.groupingSets(
        [["old_pool"], ["new_pool"]], "old_pool", "new_pool"
    )
    aggregated = grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    return aggregated.select(
        F.coalesce("old_pool", "new_pool").alias("pool"), *agg_exprs
    )


def _with_background_rate(pools: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Add the rate of new addresses for each hour and band: per second, and per unit of log pace if pace is known."""
    by_hour = pools.withColumn("hour", bucket_index("time", HOUR))
    band_width = F.when(F.col("band") == _UNKNOWN_PACE, 1).otherwise(
        _PACE_STEP * _STEPS_PER_BAND
    )
    rates = (
        by_hour.filter("not is_end")
        .groupBy("hour", "band")
        .agg((F.sum("num") / HOUR / band_width).alias("chance_rate"))
    )
    return by_hour.join(
        broadcast_if_small(rates, scratch), ["hour", "band"], "left"
    ).drop("hour")


def _successor_likelihood(pause: Column, period: int) -> Column:
    """Return the likelihood of the new address's features, given that it is the old address's successor."""

    def normal_pdf(deviation: Column, variance: Column) -> Column:
        return F.exp(-(deviation**2) / (2 * variance)) / F.sqrt(2 * math.pi * variance)

    old_pace, new_pace = (
        F.col(f"{side}.pace_step") * _PACE_STEP for side in ("old", "new")
    )
    old_variance, new_variance = (
        F.try_divide(F.lit(_PAUSE_SPREAD**2), f"{side}.pauses")
        for side in ("old", "new")
    )
    pause_density = (
        normal_pdf(F.log(pause) - old_pace, _PAUSE_SPREAD**2 + old_variance) / pause
    )
    pace_density = normal_pdf(
        new_pace - old_pace, _PACE_DRIFT**2 + old_variance + new_variance
    )
    # A successor is seen only once if the phone leaves before its next transmission.
    return pause_density * F.coalesce(pace_density, F.exp(old_pace) / period)


def _with_confidence(
    endpoints: DataFrame, best_handovers: DataFrame, output_col: str
) -> DataFrame:
    """Add the confidence of each endpoint's best handover as ``output_col`` and drop the feature columns."""
    return endpoints.join(
        best_handovers.select(*_FEATURE_COLUMNS, F.col("confidence").alias(output_col)),
        _FEATURE_COLUMNS,
        "left",
    ).drop(*_FEATURE_COLUMNS)


def _build_address_chains(
    endpoints: DataFrame, best_handovers: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return each linked ``mac`` with its chain's first address, length, and first and last time.

    Addresses with identical features compete with each other, so an accepted handover has exactly one on each side.
    """
    accepted = broadcast_if_small(
        best_handovers.filter(F.col("handover").isNotNull()).drop("confidence"), scratch
    )
    address = F.struct("first_time", "mac", "last_time")
    by_handover = endpoints.join(accepted, _FEATURE_COLUMNS).groupBy("handover")
    edges = by_handover.agg(
        F.min(address).alias("old"), F.max(address).alias("new")
    ).drop("handover")
    members = connected_components(edges, scratch).select(
        "node.*", F.col("root.mac").alias("chain_mac")
    )
    chains = members.groupBy("chain_mac").agg(
        F.count("*").alias("chain_length"),
        F.min("first_time").alias("chain_first_time"),
        F.max("last_time").alias("chain_last_time"),
    )
    return join_back(members.select("mac", "chain_mac"), chains, "chain_mac")


def _chain_visit_columns(rule: VisitRule) -> list[Column]:
    """Return the device and visit columns for an address's chain. An unlinked address is a chain of length one."""
    in_time = F.coalesce("chain_first_time", "first_time")
    observed_duration = F.try_subtract(
        F.coalesce("chain_last_time", "last_time"), in_time
    )
    stay_time = stay_length(observed_duration, F.lit(rule.slot), F.lit(rule.back_off))
    return [
        F.coalesce("chain_mac", "mac").alias("device_mac"),
        F.coalesce("chain_length", F.lit(1)).alias("address_num"),
        in_time.alias("in_time"),
        F.try_add(in_time, stay_time).alias("out_time"),
        stay_time.alias("stay_time"),
    ]
