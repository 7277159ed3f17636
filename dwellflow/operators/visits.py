"""Visit extraction: converts per-second device sightings into visits to the venue.

This differs from fixed-gap sessionization. A gap of up to one slot never ends a visit and a gap of two slots
always does, but in between it depends on how the gap aligns with the visit's slot boundaries.

Extraction operates on *spans*: (mac, first_time, last_time) rows whose two timestamps are known to belong
to the same visit. Sightings are first reduced to one span per device and slot-length time bucket.
That aggregate combines map-side before the shuffle and spreads a high-volume device over all tasks.
At most one span per bucket remains regardless of a device's row count, and the spans are
streamed through the fold rather than collected. When distinct seconds are also counted, the
timestamps themselves are shuffled in packed form and converted to spans just before the fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.clock import bucket_index
from dwellflow.operators.records import pack_sightings_by_device, sightings
from dwellflow.operators.slot_fold import SESSIONIZED_SCHEMA, SPAN_COLUMNS, fold_spans
from dwellflow.operators.time_packs import fold_packs
from dwellflow.rules import VISIT_RULE, VisitRule

VISIT_COLUMNS = ["mac", "in_time", "out_time", "stay_time"]


def extract_visits(detections: DataFrame, rule: VisitRule = VISIT_RULE) -> DataFrame:
    """Return completed visits, excluding each device's last visit, which may still be open."""
    return visits_from_spans(heard_spans(detections, rule.slot), rule).select(
        *VISIT_COLUMNS
    )


def extract_visits_with_open(
    detections: DataFrame, rule: VisitRule = VISIT_RULE, drop_once_seen: bool = True
) -> DataFrame:
    """Return all visits, with ``second_num`` (distinct sighting times) and ``is_open`` (the device's last visit).

    A device with only one distinct sighting time is treated as a passer-by and dropped, unless
    ``drop_once_seen`` is false.
    """
    sessions = pack_sightings_by_device(detections).mapInArrow(
        partial(fold_packs, slot=rule.slot), SESSIONIZED_SCHEMA
    )
    visits = _sessions_to_visits(sessions, [rule])
    if drop_once_seen:
        visits = visits.filter(~F.col("once_seen"))
    return visits.select(*VISIT_COLUMNS, "second_num", "is_open")


def heard_spans(detections: DataFrame, bucket_seconds: int) -> DataFrame:
    """Return each device's first and last sighting time in each time bucket of ``bucket_seconds``.

    The resulting spans are valid for any rule whose slot is at least ``bucket_seconds``.
    """
    grouped = sightings(detections).groupBy(
        "mac", bucket_index("time", bucket_seconds).alias("cell")
    )
    return grouped.agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time")
    ).drop("cell")


def visits_to_spans(visits: DataFrame, rule: VisitRule) -> DataFrame:
    """Convert extracted visits to spans over their occupied slots, so that extraction can resume from them."""
    return visits.select(
        "mac",
        F.col("in_time").alias("first_time"),
        (closing_time(rule) - rule.slot).alias("last_time"),
    )


def stay_length(span_duration: Column, slot: Column, back_off: Column) -> Column:
    """Return the stay time: ``span_duration`` rounded up to whole slots, plus one idle slot minus ``back_off``."""
    return span_duration + F.pmod(-span_duration, slot) + slot - back_off


def closing_time(rule: VisitRule) -> Column:
    """Return the last second at which a new sighting would still extend an extracted visit."""
    return F.col("out_time") + rule.back_off


def visits_from_spans(
    spans: DataFrame, rules: VisitRule | Sequence[VisitRule], keep_open: bool = False
) -> DataFrame:
    """Merge spans, which may overlap or contain duplicates, into visits under one or more rules.

    In addition to the visit times, the result has the spans' ``last_time``, the rule's ``slot_size``,
    ``is_first`` and ``is_open`` (the device's first and last visit), ``once_seen`` (the device has only
    one distinct sighting time) and, if present in the input, ``second_num``. Open visits are excluded unless
    ``keep_open`` is set.
    """
    rules = [rules] if isinstance(rules, VisitRule) else rules
    slots = [rule.slot for rule in rules]
    if len(set(slots)) < len(slots):
        raise ValueError(f"each rule needs a slot size of its own, got {slots}")
    placeholder_cols = (
        {} if "second_num" in spans.columns else {"second_num": F.lit(0).cast("long")}
    )
    sessions = (
        spans.repartition("mac")
        .sortWithinPartitions("mac", "first_time")
        .withColumns(placeholder_cols)
        .select(*SPAN_COLUMNS)
        .mapInArrow(
            partial(fold_spans, slots=slots, keep_open=keep_open), SESSIONIZED_SCHEMA
        )
    )
    return _sessions_to_visits(sessions, rules).drop(*placeholder_cols)


def _sessions_to_visits(sessions: DataFrame, rules: Sequence[VisitRule]) -> DataFrame:
    slots = [rule.slot for rule in rules]
    in_time = F.col("first_time")
    slot = F.col("slot_size")
    back_off = F.map_from_arrays(
        F.lit(slots), F.lit([rule.back_off for rule in rules])
    )[slot]
    span_duration = F.col("last_time") - in_time
    stay_time = stay_length(span_duration, slot, back_off)
    return sessions.select(
        "mac",
        in_time.alias("in_time"),
        (in_time + stay_time).alias("out_time"),
        stay_time.alias("stay_time"),
        "last_time",
        "slot_size",
        "is_first",
        "is_open",
        (F.col("is_first") & F.col("is_open") & (span_duration == 0)).alias(
            "once_seen"
        ),
        "second_num",
    )
