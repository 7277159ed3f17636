from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from dwellflow.functions.clock import floor_to
from dwellflow.operators import history
from dwellflow.operators.components import connected_components
from dwellflow.operators.intervals import merge_intervals, count_concurrent_devices
from dwellflow.operators.presence import build_bucket_masks, count_devices_per_bucket
from dwellflow.operators.running import RunningAggregate, with_running_aggregates
from tests.support import rows

DAY = 86400
INTERVAL_SCHEMA = "mac string, in_time long, out_time long"


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_carry_across_blocks(frames, descending):
    rng, values = Random(0), [None, -5, 0, 3, 9]
    data = sorted(
        (key, position, rng.choice(values))
        for key in "ab"
        for position in rng.sample(range(-90, 90), 60)
    )
    aggregates = {
        "total": RunningAggregate.sum("value"),
        "most": RunningAggregate.max("value"),
        "least": RunningAggregate.min("value"),
    }
    df = frames.of(data, "key string, at long, value long")
    actual = with_running_aggregates(
        df, ["key"], "at", descending=descending, block_size=7, **aggregates
    )

    def compute_expected(key: str, position: int) -> tuple:
        preceding = [
            v
            for k, p, v in data
            if k == key
            and v is not None
            and (p > position if descending else p < position)
        ]
        return (
            sum(preceding),
            max(preceding, default=None),
            min(preceding, default=None),
        )

    assert rows(actual) == [
        (key, position, value, *compute_expected(key, position))
        for key, position, value in data
    ]


def test_history_aggregates_carry_across_day_partitions(frames):
    times_by_mac = {
        "busy": [-DAY, 5, 5, 5, DAY, 9 * DAY],
        "beacon": [1, 1, 1, 1],
        "quiet": [1, 1, 2 * DAY],
    }
    df = frames.of(
        [(mac, time, 1) for mac in times_by_mac for time in times_by_mac[mac]],
        "mac string, time long, num long",
    )
    history_df = history.build_device_history(df, "time", num=F.sum)
    assert rows(
        history.with_following_aggregates(
            history_df, "time", later=RunningAggregate.sum("num")
        )
    ) == [
        (
            mac,
            time // DAY,
            time,
            device_times.count(time),
            sum(other > time for other in device_times),
        )
        for mac, device_times in sorted(times_by_mac.items())
        for time in sorted(set(device_times))
    ]


@pytest.mark.parametrize("step, origin, length", [(60, 0, 5), (7, -3, 5), (60, 0, 150)])
def test_bitmasks_count_distinct_devices_per_bucket_across_pages(
    frames, step, origin, length
):
    rng = Random(step)
    detections = [
        (rng.choice("abcde"), rng.randrange(-130 * step, 130 * step))
        for _ in range(300)
    ]

    def compute_expected(num_buckets: int) -> Counter:
        device_buckets = {
            (mac, time - (time - origin) % step + offset * step)
            for mac, time in detections
            for offset in range(num_buckets)
        }
        return Counter(bucket for _, bucket in device_buckets)

    current_counts = compute_expected(1)
    trailing_counts = compute_expected(length)
    bucket = floor_to("time", step, origin)
    last_bucket = bucket + (length - 1) * step
    masks = build_bucket_masks(
        frames.detections(detections),
        bucket,
        step,
        origin,
        now=bucket,
        lately=last_bucket,
    )
    assert rows(count_devices_per_bucket(masks, step)) == [
        (time, current_counts[time], trailing_counts[time])
        for time in sorted(trailing_counts)
    ]


@pytest.fixture(scope="module")
def intervals() -> list[tuple]:
    """Generate intervals on a six-hour grid so that many are adjacent or touch midnight. Some span weeks."""
    rng, grid_step = Random(1), DAY // 4
    starts = [
        (rng.choice("abcdef"), rng.randrange(-100, 200) * grid_step) for _ in range(300)
    ]
    return [
        (mac, start, start + grid_step * rng.choice([1] * 20 + [2, 2, 3, 4, 9, 70]))
        for mac, start in starts
    ]


def test_merges_overlapping_and_adjacent_intervals(frames, intervals):
    expected = []
    for mac, start, end in sorted(intervals):
        if expected and expected[-1][0] == mac and start <= expected[-1][2]:
            _, merged_start, merged_end, count = expected.pop()
            expected.append((mac, merged_start, max(merged_end, end), count + 1))
        else:
            expected.append((mac, start, end, 1))
    assert rows(merge_intervals(frames.of(intervals, INTERVAL_SCHEMA))) == expected


def test_open_ended_interval_merges_with_all_later_intervals(frames):
    data = [
        ("a", 5, 2**63 - 1),
        ("a", 10**9, 10**9 + 1),
        ("a", 10**12, 10**12 + 1),
        ("a", 0, 4),
    ]
    assert rows(merge_intervals(frames.of(data, INTERVAL_SCHEMA))) == [
        ("a", 0, 4, 1),
        ("a", 5, 2**63 - 1, 3),
    ]


def test_concurrent_device_counts_are_distinct_and_split_at_midnight(frames, intervals):
    expected_counts = Counter(
        time
        for _, time in {
            (mac, t) for mac, start, end in intervals for t in range(start, end, 3600)
        }
    )
    segments = rows(count_concurrent_devices(frames.of(intervals, INTERVAL_SCHEMA)))
    assert [
        (t, count) for start, end, count in segments for t in range(start, end, 3600)
    ] == sorted(expected_counts.items())
    assert all(start // DAY == (end - 1) // DAY for start, end, _ in segments)


def test_connected_components_of_path_star_and_cycle_graphs(frames):
    path_nodes = Random(0).sample(range(300), 300)
    star_edges = [(1099, leaf) for leaf in range(1000, 1099)]
    cycle_edges = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2002, 2002)]
    components = connected_components(
        frames.of(
            [*pairwise(path_nodes), *star_edges, *cycle_edges, (3000, 3000)],
            "a long, b long",
        )
    )
    nodes = [*range(300), *range(1000, 1100), *range(2000, 2003)]
    assert rows(components) == [(node, node // 1000 * 1000) for node in nodes]
