"""Data quality checks on the inputs: batch profiling, invalid records and coverage gaps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.clock import MINUTE, floor_to
from dwellflow.functions.columns import total, integer_divide
from dwellflow.functions.strict_json import normalize_line_shape, explode_field_types
from dwellflow.operators.grid import Grid
from dwellflow.operators.histogram import length_distribution
from dwellflow.operators.intervals import with_preceding_max_end
from dwellflow.operators.joins import broadcast_if_small
from dwellflow.operators.lateness import (
    ALLOWED_LATENESS,
    compute_delivery_watermarks,
    is_late,
)
from dwellflow.operators.records import (
    arrivals,
    flow_lookup,
    sightings,
    filter_not_null,
)
from dwellflow.operators.running import RunningAggregate, with_running_aggregates
from dwellflow.operators.tally import union_by_name, union_and_sum
from dwellflow.operators.visits import VISIT_COLUMNS
from dwellflow.rules import VISIT_RULE, VisitRule
from dwellflow.sources.scratch import materialize

VISIT_FAULTS = ("null", "mismatch", "odd_stay", "overlap")


def schema_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count the JSON objects in each named source by top-level field and value type.

    Lines are pre-aggregated by shape before the shuffle, and each shape is parsed once.
    """
    lines = union_by_name(
        *(
            df.select(F.lit(name).alias("source"), "line")
            for name, df in sources.items()
        )
    )
    shapes = lines.groupBy(
        "source", normalize_line_shape(F.col("line")).alias("line")
    ).count()
    return (
        explode_field_types(shapes)
        .groupBy("source", "member", "kind")
        .agg(F.sum("count").alias("line_num"))
    )


def delivery_quality(
    detections: DataFrame, allowed_lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Count total, incomplete, new, duplicate and late rows per delivery batch.

    One scan finds the new rows. The other metrics come from a second scan that counts rows by batch and second.
    """
    time = F.when(F.col("mac").isNotNull(), F.col("time")).alias("time")
    second_counts = materialize(
        detections.groupBy("batch_no", time).agg(F.count("*").alias("row_count"))
    )
    row_counts = second_counts.join(
        broadcast_if_small(compute_delivery_watermarks(second_counts)), "batch_no"
    ).select(
        "batch_no",
        "row_count",
        F.when(F.col("time").isNull(), F.col("row_count")).alias("null_num"),
        F.when(is_late(allowed_lateness), F.col("row_count")).alias("late_num"),
    )
    first_occurrences = (
        sightings(detections)
        .groupBy("mac", "time")
        .agg(F.min("batch_no").alias("batch_no"))
    )
    new_rows = first_occurrences.select("batch_no", F.lit(1).alias("fresh_num"))
    duplicate_count = F.col("row_count") - F.col("null_num") - F.col("fresh_num")
    return union_and_sum(["batch_no"], row_counts, new_rows).select(
        "batch_no",
        "row_count",
        "null_num",
        "fresh_num",
        duplicate_count.alias("repeat_num"),
        "late_num",
    )


def sighting_lateness(detections: DataFrame) -> DataFrame:
    """Count sightings by how many minutes, rounded up, they lag the latest event time of all earlier batches.

    ``cumulative_share`` is the fraction that a stream would keep with that allowed lateness.
    """
    valid_sightings = sightings(detections)
    with_watermarks = valid_sightings.join(
        broadcast_if_small(compute_delivery_watermarks(valid_sightings)), "batch_no"
    )
    lateness = length_distribution(
        with_watermarks.withColumn(
            "behind", F.zeroifnull(F.col("mark") - F.col("time"))
        ),
        "behind",
    )
    return lateness.withColumnsRenamed(
        {"minutes": "late_minutes", "num": "sighting_num"}
    )


def log_outages(
    detections: DataFrame, max_gap: int = 15 * MINUTE, rule: VisitRule = VISIT_RULE
) -> DataFrame:
    """Find log-wide gaps longer than ``max_gap`` and count the devices detected in the slot before each."""
    valid_sightings = sightings(detections)

    # An outage cannot fit inside a bucket of this size, so only each bucket's min and max times matter.
    bucket_bounds = (
        valid_sightings.groupBy(floor_to("time", max_gap))
        .agg(F.min("time").alias("next_time"), F.max("time").alias("latest"))
        .select("next_time", "latest")
    )
    last_time = F.col("last_time")
    slot_start = F.col("last_time") - rule.slot
    slot_buckets = F.array(
        floor_to(slot_start, rule.slot), floor_to(last_time, rule.slot)
    )
    outages = (
        with_running_aggregates(
            bucket_bounds, [], "next_time", last_time=RunningAggregate.max("latest")
        )
        .select("last_time", "next_time", (F.col("next_time") - last_time).alias("gap"))
        .filter(F.col("gap") > max_gap)
        .withColumn("cell", F.explode(slot_buckets))
    )
    return (
        valid_sightings.withColumn("cell", floor_to("time", rule.slot))
        .join(broadcast_if_small(outages), "cell")
        .filter(F.col("time").between(slot_start, last_time))
        .groupBy("last_time", "next_time", "gap")
        .agg(F.count_distinct("mac").alias("cut_num"))
    )


def find_invalid_visits(visits: DataFrame, rule: VisitRule = VISIT_RULE) -> DataFrame:
    """Return the rows that extraction under ``rule`` could not have produced, with failed checks in ``faults``.

    A row containing a null is flagged only as "null". Other rows can have a stay that differs from
    ``out_time - in_time`` ("mismatch"), a stay that no whole number of slots produces ("odd_stay"), or a
    start before the end of an earlier visit by the same device ("overlap").
    """
    overlapping = (
        with_preceding_max_end(filter_not_null(visits, *VISIT_COLUMNS))
        .filter(F.col("in_time") < F.col("reach"))
        .select("mac", "in_time", "reach")
    )
    stay = F.col("stay_time")
    has_null = F.array_contains(
        F.array(*(F.col(name).isNull() for name in VISIT_COLUMNS)), True
    )
    checks = {
        "mismatch": ~stay.eqNullSafe(F.try_subtract("out_time", "in_time")),
        "odd_stay": (stay < rule.slot - rule.back_off)
        | (F.pmod(stay, F.lit(rule.slot)) != -rule.back_off % rule.slot),
        "overlap": F.col("reach").isNotNull(),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(failed, check_name) for check_name, failed in checks.items()))
    )
    return (
        visits.join(broadcast_if_small(overlapping), ["mac", "in_time"], "left")
        .filter(has_null | F.greatest(*checks.values()))
        .select(
            *visits.columns,
            F.when(has_null, F.lit(["null"])).otherwise(failed_checks).alias("faults"),
        )
    )


def summarize_audit(visits: DataFrame, invalid_visits: DataFrame) -> DataFrame:
    """Count total rows, rows failing each ``find_invalid_visits`` check, and valid rows per delivery batch."""
    row_counts = visits.groupBy("batch_no").agg(F.count("*").alias("row_count"))
    fault_counts = invalid_visits.groupBy("batch_no").agg(
        *(
            F.count_if(F.array_contains("faults", fault)).alias(f"{fault}_num")
            for fault in VISIT_FAULTS
        ),
        F.count("*").alias("faulty_num"),
    )
    counts = union_and_sum(["batch_no"], row_counts, fault_counts)
    return counts.withColumn(
        "clean_num", F.col("row_count") - F.col("faulty_num")
    ).drop("faulty_num")


def flow_coverage_gaps(
    visits: DataFrame, people_flow: DataFrame, step: int = MINUTE
) -> DataFrame:
    """Find runs of ``come_in_rate`` minutes that have arrivals but no positive people-flow reading.

    Only minutes with a reading or an arrival produce intermediate rows. Each is assigned to the gap
    after the previous covered minute. A covered minute ends that gap and contributes only the
    arrivals in its first second.
    """
    buckets = Grid.covering(visits, "in_time", step)
    covered_buckets = flow_lookup(people_flow).filter(
        buckets.is_start("time") & (F.col("flow_num") > 0)
    )
    arrival_counts = (
        arrivals(visits)
        .groupBy(buckets.start_of("in_time").alias("time"))
        .agg(
            F.count("*").alias("arrival_num"),
            F.count_if(buckets.is_start("in_time")).alias("edge_num"),
        )
    )
    is_covered = F.col("flow_num") > 0
    covered_time = F.when(is_covered, F.col("time"))
    first_time = F.col("first_time")
    last_time = F.col("last_time")
    minute_count = integer_divide(last_time - first_time, step) + 1
    return (
        with_running_aggregates(
            union_and_sum(["time"], covered_buckets, arrival_counts),
            [],
            "time",
            opened_after=RunningAggregate.max(covered_time),
        )
        .groupBy(
            F.coalesce(F.col("opened_after") + step, F.lit(buckets.origin)).alias(
                "first_time"
            )
        )
        .agg(
            F.coalesce(F.max(covered_time) - step, F.lit(buckets.last_start)).alias(
                "last_time"
            ),
            total(
                F.when(is_covered, F.col("edge_num")).otherwise(F.col("arrival_num"))
            ).alias("visit_num"),
        )
        .filter((first_time <= last_time) & (F.col("visit_num") > 0))
        .select(first_time, last_time, minute_count.alias("minute_num"), "visit_num")
    )
