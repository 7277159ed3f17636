"""Streaming job that sessionizes out-of-order sightings into visits.

A visit is *final* once no sighting within the allowed lateness can change it. It is appended to ``VISITS`` when
it is final and its device has been detected again. Between triggers, ``_PENDING_SPANS`` holds the spans of roughly
the last hour, and ``IDLE_OPEN_VISITS`` holds each idle device's last visit until the device is detected again.
State is stored in tables rather than as per-key streaming state, so each trigger runs the same plan as the batch job.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwellflow.operators.lateness import ALLOWED_LATENESS
from dwellflow.operators.records import sightings
from dwellflow.operators.tally import union_by_name
from dwellflow.operators.visits import (
    VISIT_COLUMNS,
    closing_time,
    heard_spans,
    visits_to_spans,
    visits_from_spans,
)
from dwellflow.plans.touched import AffectedDevices, device_state_table
from dwellflow.rules import VISIT_RULE, VisitRule
from dwellflow.sources.scratch import ScratchFolder, materialize
from dwellflow.sources.store import Store, Table
from dwellflow.streaming.deliveries import buffer_until_complete, drain
from dwellflow.streaming.horizon import OPEN_DELIVERY, apply_watermark
from dwellflow.streaming.runner import AVAILABLE_NOW, Trigger, start_stream

VISITS = Table(
    "visits", "mac string, in_time long, out_time long, stay_time long", time="in_time"
)
IDLE_OPEN_VISITS = device_state_table("parked", VISITS.schema)
_PENDING_SPANS = Table("unsettled", "mac string, first_time long, last_time long")
_JOB_NAME = "stream_visits"


def start_visits(
    detections: DataFrame,
    location: str,
    rule: VisitRule = VISIT_RULE,
    allowed_lateness: int = ALLOWED_LATENESS,
    trigger: Trigger = AVAILABLE_NOW,
    land_whole: bool = False,
) -> StreamingQuery:
    """Append each completed visit in the ``detections`` stream to ``VISITS`` exactly once. Rows are never updated."""
    process_batch = buffer_until_complete(_sessionize_batch, OPEN_DELIVERY, land_whole)
    settings = {"job": _JOB_NAME, "allowed_lateness": allowed_lateness, **asdict(rule)}
    return start_stream(
        sightings(detections), location, settings, process_batch, trigger
    )


def drain_visits(spark: SparkSession, location: str) -> None:
    """Flush completed visits that are not yet final. Call after the input has ended and the query has stopped."""
    drain(
        spark,
        location,
        _JOB_NAME,
        _sessionize_batch,
        OPEN_DELIVERY,
        _flush_pending_spans,
    )


def _get_visit_rule(store: Store) -> VisitRule:
    return VisitRule(store.settings["slot"], store.settings["back_off"])


def _flush_pending_spans(store: Store) -> None:
    store.write(
        VISITS, visits_from_spans(store.read(_PENDING_SPANS), _get_visit_rule(store))
    )


def _sessionize_batch(
    deliveries: DataFrame, store: Store, scratch: ScratchFolder
) -> None:
    rule = _get_visit_rule(store)
    accepted_sightings, watermark = apply_watermark(deliveries, store, scratch)
    pending_spans = store.read(_PENDING_SPANS)
    sessionized = visits_from_spans(
        union_by_name(pending_spans, heard_spans(accepted_sightings, rule.slot)),
        rule,
        keep_open=True,
    )
    visits = materialize(sessionized.select(*VISIT_COLUMNS, "is_open"), scratch)
    is_final = closing_time(rule) < watermark
    is_open = F.col("is_open")

    active_devices = AffectedDevices(
        store, visits.filter(is_open).select("mac"), scratch
    )
    store.write(
        VISITS,
        union_by_name(
            active_devices.read(IDLE_OPEN_VISITS), visits.filter(is_final & ~is_open)
        ),
    )
    active_devices.replace(IDLE_OPEN_VISITS, visits.filter(is_final & is_open))

    # A start time before the watermark is fixed. A later one can still change, so that visit's spans stay unmerged.
    in_progress_spans = visits_to_spans(
        visits.filter(~is_final & (F.col("in_time") < watermark)), rule
    )
    retained_spans = pending_spans.filter(F.col("first_time") >= watermark)
    new_spans = heard_spans(
        accepted_sightings.filter(F.col("time") >= watermark), rule.slot
    )
    store.rewrite(
        _PENDING_SPANS, union_by_name(in_progress_spans, retained_spans, new_spans)
    )
