"""Compare footfall by device and by address to measure the distortion from MAC formatting and rotation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.addresses import standard_mac
from dwellflow.functions.clock import day_start
from dwellflow.functions.measures import stay_counters, stay_rates
from dwellflow.models.rotation import (
    AMBIGUOUS,
    link_rotating_addresses,
    with_linked_addresses,
)
from dwellflow.operators.records import sightings
from dwellflow.operators.tally import union_and_sum
from dwellflow.operators.visits import extract_visits_with_open
from dwellflow.rules import STAY_LIMITS, VISIT_RULE, StayLimits, VisitRule
from dwellflow.sources.scratch import ScratchFolder, materialize, low_disk_usage


def daily_resolved_visits(
    detections: DataFrame,
    rule: VisitRule = VISIT_RULE,
    limits: StayLimits = STAY_LIMITS,
) -> DataFrame:
    """Return visit and stay metrics per UTC day and ``identity``: 'address' (as logged) or 'device'.

    For 'device', MAC addresses are normalised and rotating addresses are linked before visits are extracted.
    Open visits are included because most devices visit only once. ``unresolved_num`` counts the addresses first
    seen that day that may match another address but could not be linked; each may inflate the visit count by one.
    """

    def aggregate_daily(detections_df: DataFrame, identity: str) -> DataFrame:
        return (
            extract_visits_with_open(detections_df, rule)
            .groupBy(
                day_start("in_time").alias("day_start"),
                F.lit(identity).alias("identity"),
            )
            .agg(*stay_counters(limits))
        )

    spark = detections.sparkSession
    normalized = sightings(detections).select(
        F.coalesce(standard_mac("mac"), "mac").alias("mac"), "time"
    )
    with low_disk_usage(spark), ScratchFolder(spark, "identity") as scratch:
        links = link_rotating_addresses(normalized, rule=rule)
        unresolved = (
            links.filter(F.col("status") == AMBIGUOUS)
            .groupBy(
                day_start("first_time").alias("day_start"),
                F.lit("device").alias("identity"),
            )
            .agg(F.count("*").alias("unresolved_num"))
        )
        # Run the extractions sequentially so that only one set of the log's shuffle files is on disk at a time.
        by_address = materialize(aggregate_daily(detections, "address"), scratch)
        by_device = materialize(
            aggregate_daily(with_linked_addresses(normalized, links), "device"), scratch
        )
        counters = union_and_sum(
            ["day_start", "identity"], by_address, by_device, unresolved
        )
        return materialize(
            counters.select(
                "day_start", "identity", "visit_num", *stay_rates(), "unresolved_num"
            )
        )
