"""End-to-end reports that extract visits from raw sightings and aggregate them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.clock import DAY, MINUTE, day_start
from dwellflow.functions.measures import mean_stay, rounded_ratio, stay_counters
from dwellflow.operators.grid import Grid
from dwellflow.operators.records import filter_device_visits
from dwellflow.operators.tally import union_by_name, union_and_sum
from dwellflow.operators.visits import extract_visits, heard_spans, visits_from_spans
from dwellflow.reports.traffic import count_per_bucket, passer_flow
from dwellflow.rules import STAY_LIMITS, VISIT_RULE, StayLimits, VisitRule
from dwellflow.sources.scratch import materialize

SLOT_SIZES = (60, 120, 300, 600, 1800)


def measured_come_in_rate(
    detections: DataFrame, rule: VisitRule = VISIT_RULE, step: int = MINUTE
) -> DataFrame:
    """Compute the per-minute entry rate without a people counter: starts of completed visits / devices detected."""
    visits = materialize(extract_visits(detections, rule).select("in_time"))
    buckets = Grid.covering(visits, "in_time", step)
    device_counts = passer_flow(detections, buckets).withColumnRenamed(
        "num", "flow_num"
    )
    return (
        count_per_bucket(visits, "in_time", buckets)
        .join(device_counts, "time")
        .withColumn("in_rate", rounded_ratio("num", "flow_num"))
    )


def slot_sensitivity(
    detections: DataFrame,
    slot_sizes: Sequence[int] = SLOT_SIZES,
    limits: StayLimits = STAY_LIMITS,
) -> DataFrame:
    """Compare visit extraction results across slot sizes. All sizes share one scan and the same shuffles."""
    rules = [VisitRule.centred(slot) for slot in slot_sizes]
    counts = (
        visits_from_spans(heard_spans(detections, min(slot_sizes)), rules)
        .groupBy("slot_size")
        .agg(*stay_counters(limits), F.count_if("is_first").alias("device_num"))
    )
    all_slot_sizes = detections.sparkSession.tvf.explode(F.lit(list(slot_sizes))).toDF(
        "slot_size"
    )
    return union_and_sum(["slot_size"], counts, all_slot_sizes).select(
        "slot_size", "visit_num", "device_num", "jump_num", "deep_num", mean_stay()
    )


def daily_entry_funnel(
    detections: DataFrame,
    rule: VisitRule = VISIT_RULE,
    limits: StayLimits = STAY_LIMITS,
) -> DataFrame:
    """Count the devices per UTC day that were detected, started a visit, did not bounce, and made a deep visit."""
    rule.require_daily_breaks()
    detected_days = F.sequence(day_start("in_time"), "last_time", F.lit(DAY))
    is_entry = ~F.col("once_seen") & (F.col("in_time") >= F.col("day_start"))
    longest_stay = F.col("longest_stay")
    return (
        visits_from_spans(heard_spans(detections, rule.slot), rule, keep_open=True)
        .withColumn("day_start", F.explode(detected_days))
        .groupBy("mac", "day_start")
        .agg(F.max(F.when(is_entry, F.col("stay_time"))).alias("longest_stay"))
        .groupBy("day_start")
        .agg(
            F.count("*").alias("heard_num"),
            F.count(longest_stay).alias("entered_num"),
            F.count_if(longest_stay > limits.bounce).alias("stayed_num"),
            F.count_if(longest_stay >= limits.deep).alias("deep_num"),
        )
    )


def new_returning_with_history(
    detections: DataFrame, archived_visits: DataFrame, rule: VisitRule = VISIT_RULE
) -> DataFrame:
    """Count new and returning devices per UTC day of an incoming log, using the visit archive as history.

    ``archive_only_num`` counts the returning devices that would be classified as new without the archive.
    """
    incoming = extract_visits(detections, rule).select(
        "mac", day_start("in_time").alias("fresh_day")
    )
    archived = filter_device_visits(archived_visits).select(
        "mac", F.col("in_time").alias("archived_at")
    )
    device_days = (
        union_by_name(incoming, archived)
        .groupBy("mac")
        .agg(
            F.sort_array(F.collect_set("fresh_day")).alias("days"),
            F.min("archived_at").alias("archived_at"),
        )
        .select("archived_at", F.posexplode("days").alias("earlier_days", "day_start"))
    )
    seen_in_log = F.col("earlier_days") > 0
    seen_in_archive = F.coalesce(
        F.col("archived_at") < F.col("day_start"), F.lit(False)
    )
    return device_days.groupBy("day_start").agg(
        F.count_if(~seen_in_log & ~seen_in_archive).alias("new_num"),
        F.count_if(seen_in_log | seen_in_archive).alias("old_num"),
        F.count_if(~seen_in_log & seen_in_archive).alias("archive_only_num"),
    )
