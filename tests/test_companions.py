from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from dwellflow.reports.companions import companion_groups, companion_pairs
from tests.support import rows


def generate_device_histories(
    num_devices: int, num_visit_keys: int
) -> dict[str, set[int]]:
    rng, histories = Random(num_devices), {}
    for index in range(num_devices):
        sampled_visits = set(
            rng.sample(range(num_visit_keys), rng.choice([0, 1, 2, 3, 5, 8]))
        )
        shared_visits = rng.choice([set(), set(), *list(histories.values())[-1:]])
        histories[f"{rng.randrange(1000)}-{index}"] = sampled_visits | {
            visit for visit in shared_visits if rng.random() < 0.9
        }
    return histories


def reference_pairs(histories: dict[str, set[int]]) -> list[tuple]:
    pair_counts = (
        (a, b, len(x & y), len(x), len(y))
        for (a, x), (b, y) in combinations(sorted(histories.items()), 2)
    )
    return [
        pair for pair in pair_counts if pair[2] >= 3 and 2 * pair[2] >= max(pair[3:])
    ]


@pytest.mark.parametrize(
    "devices, occasions", [(200, 2000), (300, 60)], ids=["quiet", "crowded"]
)
def test_pairs_and_groups_match_brute_force(frames, devices, occasions):
    histories = generate_device_histories(devices, occasions)
    visits_df = frames.visits(
        2
        * [
            (mac, visit // 2, 60 + visit % 2)
            for mac, history in histories.items()
            for visit in history
        ]
    )
    pairs, groups = reference_pairs(histories), {}
    for a, b, *_ in pairs:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))
    assert len(pairs) > 10
    assert rows(companion_pairs(visits_df)) == pairs
    assert rows(companion_groups(visits_df)) == sorted(
        (mac, min(group), len(group)) for mac, group in groups.items()
    )


def crowd(spark, num_devices: int, *in_times):
    return (
        spark.range(num_devices)
        .select(
            F.format_string("%06d", "id").alias("mac"),
            F.explode(F.array(*map(F.lit, in_times))).alias("in_time"),
        )
        .withColumn("out_time", F.col("in_time") + 60)
    )


def test_devices_sharing_only_two_hot_visit_keys_are_not_paired(spark):
    per_pair_in_time = 100 + F.floor(F.col("id") / 2)
    assert (
        companion_pairs(crowd(spark, 100_000, 1, 2, per_pair_in_time)).count() == 50_000
    )


def test_large_group_is_built_without_enumerating_pairs(spark):
    groups_df = companion_groups(crowd(spark, 100_000, 1, 2, 3))
    assert rows(groups_df.groupBy("group_mac", "group_size").count()) == [
        ("000000", 100_000, 100_000)
    ]
