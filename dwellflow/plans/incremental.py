"""Incremental jobs that update stored tables as numbered batches arrive.

Each job takes input rows and a store location. It selects the batches that have not been applied yet,
processes the devices in them, and commits the tables and batch progress atomically. Reruns are idempotent,
even after an interruption. A batch is identified by its number and a checksum of its rows, so rows added
to a batch later are merged too. Computing the checksums requires one full scan of the input.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.clock import DAY, day_start
from dwellflow.functions.measures import STAY_COUNTERS, stay_counters
from dwellflow.operators.records import active_periods, filter_device_visits
from dwellflow.operators.tally import union_by_name, union_and_sum
from dwellflow.operators.visits import (
    VISIT_COLUMNS,
    heard_spans,
    visits_to_spans,
    visits_from_spans,
)
from dwellflow.plans.jobs import JobResult
from dwellflow.plans.touched import AffectedDevices, device_state_table
from dwellflow.reports.daily import format_daily_report, count_daily_devices
from dwellflow.rules import STAY_LIMITS, VISIT_RULE, StayLimits, VisitRule
from dwellflow.sources.scratch import ScratchFolder, materialize
from dwellflow.sources.store import Store, Table

logger = logging.getLogger(__name__)

CURRENT_VISITS = Table(
    "current_visits",
    "mac string, in_time long, out_time long, stay_time long, batch_no long, first_batch long",
    time="in_time",
)
DAILY_REPORT = Table(
    "daily_report",
    "time long, jump_out_rate double, deep_in_rate double, avg_stay_time double, "
    "new_num long, old_num long, customer_num long",
)
UNFINISHED_VISITS = device_state_table(
    "unfinished_visits", "mac string, in_time long, out_time long"
)
_DAY_COUNTERS = Table(
    "day_counters",
    "time long, visit_num long, jump_num long, deep_num long, stay_sum decimal(38,0), stay_num long, "
    "device_num long, new_num long",
)
_VISITING_DAYS = device_state_table("visiting_days", "mac string, periods array<long>")
_CURRENT_STAYS = Table(
    "current_stays",
    "mac string, in_time long, stay_time long, batch_no long",
    time="in_time",
)
_HEARD_SPANS = Table(
    "heard_spans",
    "mac string, first_time long, last_time long",
    time="first_time",
    period=DAY,
)


@dataclass(frozen=True)
class _IncrementalBatch:
    """The valid ``rows`` of the new batches and the partitions they belong to."""

    store: Store
    scratch: ScratchFolder
    rows: DataFrame
    partitions: set[int]


def upsert_visits(deliveries: DataFrame, location: str) -> JobResult:
    """Upsert visits into ``CURRENT_VISITS``, keeping one row per (mac, in_time).

    The latest batch takes precedence. Ties are broken by the greatest out_time, then the greatest stay_time.
    """
    store = Store(deliveries.sparkSession, location, {"job": "upsert_visits"})
    rejected = _apply_new_batches(
        deliveries, "in_time", store, CURRENT_VISITS, _merge_visits
    )
    return JobResult(store.read(CURRENT_VISITS), rejected)


def incremental_daily_kpis(
    deliveries: DataFrame, location: str, limits: StayLimits = STAY_LIMITS
) -> JobResult:
    """Update ``DAILY_REPORT``, aggregated by UTC day, to reflect the latest version of each visit."""
    store = Store(
        deliveries.sparkSession,
        location,
        {"job": "incremental_daily_kpis", **asdict(limits)},
    )
    rejected = _apply_new_batches(
        deliveries,
        "in_time",
        store,
        _CURRENT_STAYS,
        partial(_update_daily_counters, limits=limits),
    )
    return JobResult(store.read(DAILY_REPORT), rejected)


def incremental_visit_extraction(
    deliveries: DataFrame, location: str, rule: VisitRule = VISIT_RULE
) -> JobResult:
    """Update the finished visits to match a full extraction over all detections, including late-arriving ones."""
    rule.require_daily_breaks()
    store = Store(
        deliveries.sparkSession,
        location,
        {"job": "incremental_visit_extraction", **asdict(rule)},
    )
    rejected = _apply_new_batches(
        deliveries, "time", store, _HEARD_SPANS, partial(_recompute_visits, rule=rule)
    )
    return JobResult(store.read(finished_visits_table(rule)), rejected)


def finished_visits_table(rule: VisitRule = VISIT_RULE) -> Table:
    """Define the finished visits table, partitioned by the last day on which a detection could extend each visit."""
    schema = "mac string, in_time long, out_time long, stay_time long"
    return Table(
        "finished_visits", schema, time=f"out_time + {rule.back_off}", period=DAY
    )


def _apply_new_batches(
    deliveries: DataFrame,
    time: str,
    store: Store,
    table: Table,
    apply: Callable[[_IncrementalBatch], None],
) -> dict[str, int]:
    """Run ``apply`` on the unprocessed batches and commit. Return the number of their rows with a null key."""
    applied_batches = store.progress.get("deliveries", [])
    has_key = F.col("mac").isNotNull() & F.col(time).isNotNull()
    batch_stats = deliveries.groupBy("batch_no").agg(
        F.sum(F.xxhash64(*sorted(deliveries.columns)).cast("decimal(20, 0)"))
        .cast("string")
        .alias("checksum"),
        F.collect_set(F.when(has_key, table.partition(time))).alias("partitions"),
        F.count_if(~has_key).alias("keyless"),
    )
    new_batches = [
        row
        for row in batch_stats.collect()
        if [row.batch_no, row.checksum] not in applied_batches
    ]
    batch_numbers = sorted(row.batch_no for row in new_batches)
    null_key_count = sum(row.keyless for row in new_batches)
    if partitions := {partition for row in new_batches for partition in row.partitions}:
        with ScratchFolder(store.spark, "step") as scratch:
            apply(
                _IncrementalBatch(
                    store,
                    scratch,
                    deliveries.filter(F.col("batch_no").isin(batch_numbers) & has_key),
                    partitions,
                )
            )
    if new_batches:
        applied_batches = sorted(
            applied_batches + [[row.batch_no, row.checksum] for row in new_batches]
        )
        store.commit(
            deliveries=applied_batches,
            keyless_rows=store.progress.get("keyless_rows", 0) + null_key_count,
        )
    logger.info(
        "applied deliveries %s, ignoring %d rows without mac or %s",
        batch_numbers,
        null_key_count,
        time,
    )
    return {"deliveries": null_key_count}


def _merge_visits(step: _IncrementalBatch) -> None:
    merged = (
        union_by_name(
            step.store.read(CURRENT_VISITS, step.partitions),
            step.rows.withColumn("first_batch", F.col("batch_no")),
        )
        .groupBy("mac", "in_time")
        .agg(
            F.max(F.struct("batch_no", "out_time", "stay_time")).alias("winner"),
            F.min("first_batch").alias("first_batch"),
        )
        .select("mac", "in_time", "winner.*", "first_batch")
    )
    step.store.write(CURRENT_VISITS, merged, replacing=step.partitions)


def _update_daily_counters(step: _IncrementalBatch, limits: StayLimits) -> None:
    """Merge the affected devices' visits and apply the resulting deltas to the daily counters.

    A late or corrected visit can reclassify its device from new to returning, or vice versa, on any later day.
    The device's stored list of visit days identifies those days, so no other weekly partitions are read.
    """
    store, weeks = step.store, step.partitions
    affected_devices = AffectedDevices(
        store, step.rows.select("mac").distinct(), step.scratch
    )
    old_stays = affected_devices.read(_CURRENT_STAYS, weeks)
    old_days = affected_devices.read(_VISITING_DAYS)
    merged = (
        union_by_name(old_stays, step.rows)
        .groupBy("mac", "in_time")
        .agg(F.max(F.struct("batch_no", "stay_time")).alias("winner"))
        .select("mac", "in_time", "winner.*")
    )
    new_stays = materialize(merged, step.scratch)
    unchanged_days = old_days.select("mac", F.explode("periods").alias("in_time"))
    unchanged_days = unchanged_days.filter(~_CURRENT_STAYS.partition().isin(weeks))
    new_days = materialize(
        active_periods(
            union_by_name(unchanged_days, filter_device_visits(new_stays)),
            day_start("in_time"),
        ),
        step.scratch,
    )

    def compute_counters(visits: DataFrame, visit_days: DataFrame) -> DataFrame:
        by_day = visits.groupBy(day_start("in_time").alias("time")).agg(
            *stay_counters(limits)
        )
        return union_by_name(by_day, count_daily_devices(visit_days))

    negated_counters = {
        name: -F.col(name) for name in (*STAY_COUNTERS, "device_num", "new_num")
    }
    deltas = (
        compute_counters(new_stays, new_days),
        compute_counters(old_stays, old_days).withColumns(negated_counters),
    )
    store.rewrite(
        _DAY_COUNTERS, union_and_sum(["time"], store.read(_DAY_COUNTERS), *deltas)
    )
    store.rewrite(DAILY_REPORT, format_daily_report(store.read(_DAY_COUNTERS)))
    affected_devices.replace(_CURRENT_STAYS, new_stays, weeks)
    affected_devices.replace(_VISITING_DAYS, new_days)


def _recompute_visits(step: _IncrementalBatch, rule: VisitRule) -> None:
    """Recompute each affected device's visits from its earliest day in the batch, resuming any visit in progress.

    Detections are stored as spans, which is all that extraction requires. Other devices and earlier
    days are not recomputed.
    """
    store = step.store
    finished_table = finished_visits_table(rule)
    # Use a bucket size that divides a day evenly so that no span crosses a partition boundary.
    store.write(_HEARD_SPANS, heard_spans(step.rows, math.gcd(rule.slot, DAY)))
    affected_days = _get_affected_days(step.partitions, store.partitions(_HEARD_SPANS))
    first_days = step.rows.groupBy("mac").agg(
        F.min(finished_table.partition("time")).alias("first_day")
    )
    affected_devices = AffectedDevices(store, first_days, step.scratch)

    def in_recompute_range(time: str | None = None) -> Column:
        day = finished_table.partition(time)
        return day.isin(affected_days) & (day >= F.col("first_day"))

    # Include each device's open visit even if it is from another day. An earlier one is now extended or
    # closed; a later one shows that the recomputed visits are not the device's last.
    existing_visits = union_by_name(
        affected_devices.read(finished_table, affected_days).filter(
            in_recompute_range()
        ),
        affected_devices.read(UNFINISHED_VISITS),
    )
    spans = union_by_name(
        affected_devices.read(_HEARD_SPANS, affected_days).filter(
            in_recompute_range("first_time")
        ),
        visits_to_spans(existing_visits.filter(~in_recompute_range("in_time")), rule),
    )
    visits = materialize(
        visits_from_spans(spans, rule, keep_open=True).select(
            *VISIT_COLUMNS, "is_open"
        ),
        step.scratch,
    )
    affected_devices.replace(
        finished_table,
        visits.filter(~F.col("is_open")),
        affected_days,
        where=in_recompute_range(),
    )
    affected_devices.replace(UNFINISHED_VISITS, visits.filter("is_open"))


def _get_affected_days(batch_days: set[int], detection_days: set[int]) -> set[int]:
    """Return the days to recompute. A detection can shift later visits, but not past a day with no detections."""
    days: set[int] = set()
    for day in batch_days:
        while day in detection_days and day not in days:
            days.add(day)
            day += 1
        days.add(day)
    return days
