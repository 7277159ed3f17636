"""Test that packed timestamps give the same results as raw sightings, regardless of task and batch boundaries."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dwellflow.operators import time_packs
from dwellflow.operators.records import pack_sightings_by_device
from dwellflow.operators.slot_fold import fold_spans
from dwellflow.operators.visits import extract_visits_with_open
from dwellflow.reports.devices import device_directory
from tests.support import get_query_plan, rows


@pytest.fixture
def times() -> dict[str, list[int]]:
    """Generate timestamps per device, including duplicates, near page boundaries and the int64 limits."""
    rng, times_by_mac = Random(1), defaultdict(list)
    for _ in range(600):
        base_time = rng.choice([-(2**63), -50, 65_500, 3 * 65_536 - 50, 2**63 - 100])
        times_by_mac[rng.choice(["", "a", "A", "é", "x" * 3000])].append(
            base_time + rng.randrange(100)
        )
    return {**times_by_mac, "once": [7]}


@pytest.fixture(params=[1, 7, 10_000])
def sorted_packs(request, times, monkeypatch) -> list[pa.RecordBatch]:
    monkeypatch.setattr(time_packs, "_PACKED_BYTES", 10_000)
    monkeypatch.setattr(time_packs, "_UNPACKED_BYTES", 50)
    sightings = [
        {"mac": mac, "time": time}
        for mac, timestamps in times.items()
        for time in timestamps
    ]
    Random(2).shuffle(sightings)
    packs = pa.Table.from_batches(
        time_packs.pack_sightings(
            pa.Table.from_pylist(sightings).to_batches(request.param)
        )
    )
    return packs.sort_by([("mac", "ascending"), ("page", "ascending")]).to_batches(
        request.param
    )


def test_device_summaries_from_packs_match_raw_sightings(times, sorted_packs):
    summaries = pa.Table.from_batches(
        time_packs.summarise_devices(sorted_packs)
    ).to_pylist()
    assert [tuple(summary.values()) for summary in summaries] == [
        (mac, min(timestamps), max(timestamps), len(timestamps), len(set(timestamps)))
        for mac, timestamps in sorted(times.items())
    ]


def test_high_volume_device_is_packed_into_two_bytes_per_distinct_second(spark):
    skewed_df = spark.range(300_000, numPartitions=1).select(
        F.lit("beacon").alias("mac"), F.expr("id div 3").alias("time")
    )
    pack_sizes = pack_sightings_by_device(skewed_df).select(
        "page", F.octet_length("seconds")
    )
    assert rows(pack_sizes) == [(0, 2 * 65_536), (1, 2 * 34_464)]
    assert rows(device_directory(skewed_df)) == [
        ("beacon", 0, 99_999, 300_000, 100_000, False)
    ]


@pytest.mark.parametrize("slot", [1, 4, 120, 100_000])
def test_visits_from_packs_match_visits_from_single_second_spans(
    times, sorted_packs, slot
):
    spans = [
        {"mac": mac, "first_time": time, "last_time": time, "second_num": 1}
        for mac, timestamps in sorted(times.items())
        for time in sorted(set(timestamps))
    ]
    expected = pa.Table.from_batches(
        fold_spans(pa.Table.from_pylist(spans).to_batches(), [slot], keep_open=True)
    )
    assert (
        pa.Table.from_batches(time_packs.fold_packs(sorted_packs, slot)).to_pylist()
        == expected.to_pylist()
    )


def test_extract_visits_with_open_uses_single_shuffle(frames):
    assert (
        get_query_plan(
            extract_visits_with_open(frames.heard(phone=[0, 60, 900]))
        ).count("Exchange")
        == 1
    )
