from __future__ import annotations

from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dwellflow import VisitRule, extract_visits, extract_visits_with_open
from dwellflow.operators.slot_fold import SPAN_COLUMNS, fold_spans
from dwellflow.operators.tally import union_by_name
from dwellflow.operators.visits import (
    VISIT_COLUMNS,
    heard_spans,
    visits_to_spans,
    visits_from_spans,
)
from dwellflow.session import session_settings
from tests import odd_data
from tests.support import reference_closed_visits, rows, reference_visits

EXAMPLES = {
    "plain": [1000, 1060, 1120, 1500, 1560, 3000],
    "long_gap_joins": [2000, 2001, 2240, 2900],
    "short_gap_splits": [3000, 3121, 4000],
    "once": [5000, 5000],
    "single_visit": range(6000, 6601, 60),
    "two_slots_split": [7000, 7240, 9000],
}


def test_extracts_closed_visits(frames):
    assert rows(extract_visits(frames.heard(**EXAMPLES))) == [
        ("long_gap_joins", 2000, 2300, 300),
        ("plain", 1000, 1180, 180),
        ("plain", 1500, 1680, 180),
        ("short_gap_splits", 3000, 3060, 60),
        ("short_gap_splits", 3121, 3181, 60),
        ("two_slots_split", 7000, 7060, 60),
        ("two_slots_split", 7240, 7300, 60),
    ]


def test_extracts_open_visits(frames):
    visits = extract_visits_with_open(frames.heard(**EXAMPLES))
    assert rows(visits.filter("is_open").drop("is_open")) == [
        ("long_gap_joins", 2900, 2960, 60, 1),
        ("plain", 3000, 3060, 60, 1),
        ("short_gap_splits", 4000, 4060, 60, 1),
        ("single_visit", 6000, 6660, 660, 11),
        ("two_slots_split", 9000, 9060, 60, 1),
    ]


@pytest.mark.parametrize("slot, back_off", [(120, 60), (7, 0), (61, 61), (1800, 900)])
def test_extraction_matches_reference_across_small_arrow_batches(
    spark, frames, slot, back_off
):
    sightings = odd_data.detections(Random(slot))
    detections = frames.detections(sightings)
    rule = VisitRule(slot, back_off)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert rows(extract_visits(detections, rule)) == reference_closed_visits(
            sightings, slot, back_off
        )
        all_visits = extract_visits_with_open(detections, rule, drop_once_seen=False)
        assert rows(all_visits) == reference_visits(sightings, slot, back_off)


def test_invalid_timestamps_are_used_without_repair(frames):
    sightings = [
        ("a", time)
        for time in (-(2**62) - 5, -1, 33, 1_747_000_000, 1_747_000_000_123, 2**63 - 1)
    ]
    assert rows(
        extract_visits(frames.detections(sightings))
    ) == reference_closed_visits(sightings)


def test_high_volume_device_is_aggregated_to_one_span_per_slot(spark):
    skewed_df = spark.range(1_000_000).select(
        F.lit("beacon").alias("mac"), (F.col("id") % 86400).alias("time")
    )
    assert heard_spans(skewed_df, 120).count() == 720
    assert rows(extract_visits_with_open(skewed_df)) == [
        ("beacon", 0, 86460, 86460, 86400, True)
    ]


def test_incremental_extraction_matches_reference(frames):
    sightings = odd_data.detections(Random(5))
    rule = VisitRule()
    detections = frames.detections(sightings)
    before_cutoff = F.col("time") < 86400
    prior_visits = visits_from_spans(
        heard_spans(detections.filter(before_cutoff), 120), rule, keep_open=True
    )
    spans = union_by_name(
        visits_to_spans(prior_visits, rule),
        heard_spans(detections.filter(~before_cutoff), 120),
    )
    assert rows(
        visits_from_spans(spans, rule).select(*VISIT_COLUMNS)
    ) == reference_closed_visits(sightings)


@pytest.mark.parametrize("slot, back_off", [(0, 0), (120, -1), (120, 121)])
def test_visit_rule_rejects_invalid_parameters(slot, back_off):
    with pytest.raises(ValueError):
        VisitRule(slot, back_off)


@settings(max_examples=300, deadline=None, database=None)
@given(
    devices=st.lists(
        st.lists(st.tuples(st.integers(0, 25), st.integers(0, 10)), min_size=1),
        min_size=1,
        max_size=4,
    ),
    batch_size=st.integers(1, 12),
)
def test_fold_spans_matches_reference_for_overlapping_spans(devices, batch_size):
    spans = [
        (str(mac), start, start + length, 0)
        for mac, span_specs in enumerate(devices)
        for start, (_, length) in zip(
            accumulate(offset for offset, _ in span_specs), span_specs
        )
    ]
    table = pa.table(list(zip(*spans)), names=SPAN_COLUMNS)
    actual = pa.Table.from_batches(
        fold_spans(table.to_batches(batch_size), [10], keep_open=True)
    ).to_pylist()
    expected = reference_visits(
        [(mac, time) for mac, *endpoints, _ in spans for time in endpoints],
        slot=10,
        back_off=5,
    )
    assert [(row["mac"], row["first_time"], row["is_open"]) for row in actual] == [
        (*v[:2], v[5]) for v in expected
    ]
    assert [row["is_first"] for row in actual] == [True] + [
        row["is_open"] for row in actual[:-1]
    ]
