"""Test linking of rotating MAC addresses against ground truth. All devices and addresses are synthetic."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from dwellflow.functions.clock import DAY, HOUR
from dwellflow.models.identity import daily_resolved_visits
from dwellflow.models.rotation import MIN_CONFIDENCE, link_rotating_addresses
from tests.support import rows, stored_row_counts


def address(device_id: int, rotation_index: int, first_octet: str = "02") -> str:
    return f"{first_octet}:00:00:{device_id // 256:02x}:{device_id % 256:02x}:{rotation_index:02x}"


def crowd(num_devices: int, span: int, period: int) -> tuple[list[tuple], set[tuple]]:
    """Generate sightings and ground-truth (old, new) MAC handovers. Every second device rotates its address."""
    rng = Random(num_devices)
    sightings = []
    handovers = set()
    for device_id in range(num_devices):
        start = rng.randrange(span)
        probe_interval = rng.choice([20, 45, 75])
        duration = rng.randrange(100, 3000)
        seen_macs, elapsed = {}, 0
        while elapsed < duration:
            mac = address(device_id, elapsed // period if device_id % 2 else 0)
            seen_macs[mac] = None
            sightings.append((mac, start + elapsed))
            elapsed += max(1, round(probe_interval * rng.lognormvariate(0, 0.3)))
        handovers.update(pairwise(seen_macs))
    return sightings, handovers


def extract_handovers(links) -> set[tuple]:
    chains = defaultdict(list)
    for _, device, mac in rows(links.select("first_time", "device_mac", "mac")):
        chains[device].append(mac)
    return {pair for chain in chains.values() for pair in pairwise(chain)}


@pytest.mark.parametrize("period", [600, 900])
def test_low_traffic_linking_has_high_precision_and_recall(frames, period):
    sightings, ground_truth = crowd(400, 2 * DAY, period)
    predicted = extract_handovers(
        link_rotating_addresses(
            frames.detections([*sightings, *sightings[::7], (None, 5), ("x", None)])
        )
    )
    assert len(predicted & ground_truth) >= 0.8 * len(ground_truth)
    assert len(predicted - ground_truth) <= 0.05 * len(predicted)


@pytest.mark.parametrize(
    "phones, span, least_precision, least_recall",
    [(1000, 12 * HOUR, 0.95, 0.18), (6000, 7 * HOUR, MIN_CONFIDENCE, 0.003)],
    ids=["ten_times_as_busy", "a_hundred_times_as_busy"],
)
def test_high_traffic_linking_maintains_precision_and_flags_ambiguous_handovers(
    frames, phones, span, least_precision, least_recall
):
    sightings, ground_truth = crowd(phones, span, 600)
    links = link_rotating_addresses(frames.detections(sightings))
    predicted = extract_handovers(links)
    statuses = rows(links.select("mac", "status"))
    assert len(predicted & ground_truth) >= least_recall * len(ground_truth)
    assert len(predicted & ground_truth) >= least_precision * len(predicted)
    assert len(predicted - ground_truth) <= 0.02 * len(ground_truth)
    assert [mac for mac, _ in statuses] == sorted({mac for mac, _ in sightings})
    candidate_macs = {
        mac for mac, status in statuses if status in ("linked", "ambiguous")
    }
    assert sum(
        candidate_macs >= set(handover) for handover in ground_truth
    ) >= 0.95 * len(ground_truth)
    assert rows(links.select("period", "period_source").distinct()) == [
        (600, "detected")
    ]


@pytest.fixture
def one_long_stay() -> list[tuple]:
    return [
        (address(1, elapsed // 600), 119 + elapsed) for elapsed in range(0, 1500, 30)
    ]


def test_chain_uses_first_mac_as_device_id_and_forms_one_visit(frames, one_long_stay):
    public_mac_sightings = [
        (address(2, elapsed // 600, "00"), DAY + elapsed)
        for elapsed in range(0, 1500, 30)
    ]
    expected_visit = (address(1, 0), 3, 119, 1739, 1620, "linked", 600, "given")
    links = link_rotating_addresses(
        frames.detections(one_long_stay + public_mac_sightings), period=600
    )
    assert rows(links.filter("confidence > 0.95").drop("confidence")) == [
        (address(1, 0), 119, 689, *expected_visit),
        (address(1, 1), 719, 1289, *expected_visit),
        (address(1, 2), 1319, 1589, *expected_visit),
    ]


def test_every_private_address_gets_a_status(frames):
    def full_period_times(start: int) -> range:
        return range(start, start + 600, 30)

    expected = [
        *[(full_period_times(0), "linked"), ([600], "linked")],
        *[
            (full_period_times(DAY), "ambiguous"),
            (full_period_times(DAY + 600), "ambiguous"),
            (full_period_times(DAY + 600), "ambiguous"),
        ],
        *[([2 * DAY, 2 * DAY + 3], "no_candidate"), ([3 * DAY, 4 * DAY], "long_lived")],
    ]
    detections = frames.detections(
        (address(0, i), time) for i, (times, _) in enumerate(expected) for time in times
    )
    links = link_rotating_addresses(detections).select("mac", "status", "period_source")
    assert rows(links) == [
        (address(0, i), status, "assumed") for i, (_, status) in enumerate(expected)
    ]
    assert rows(
        daily_resolved_visits(detections)
        .filter("unresolved_num > 0")
        .select("day_start", "unresolved_num")
    ) == [(DAY, 3)]


def test_resolved_visits_count_device_once_across_mac_formats_and_rotations(
    frames, one_long_stay
):
    sightings = [
        (mac.replace(":", "-") if time < 200 else mac, time)
        for mac, time in one_long_stay
    ]
    assert rows(daily_resolved_visits(frames.detections(sightings))) == [
        (0, "address", 4, 0.25, 0.0, 450.0, 0),
        (0, "device", 1, 0.0, 1.0, 1620.0, 0),
    ]


def test_resolved_visits_are_empty_for_empty_input(frames):
    assert rows(daily_resolved_visits(frames.detections([]))) == []


def test_linking_materializes_rows_per_address_not_per_candidate_pair(frames):
    sightings, _ = crowd(600, HOUR, 600)
    num_addresses = len({mac for mac, _ in sightings})
    with stored_row_counts() as row_counts:
        links = link_rotating_addresses(frames.detections(sightings))
    assert links.count() == num_addresses
    assert max(row_counts) <= 2 * num_addresses


def test_linking_leaves_session_config_unchanged(spark, frames, one_long_stay):
    original_conf = spark.conf.getAll
    link_rotating_addresses(frames.detections(one_long_stay))
    assert spark.conf.getAll == original_conf


def test_resolved_visits_do_not_materialize_raw_detections(frames, one_long_stay):
    with stored_row_counts() as row_counts:
        resolved = daily_resolved_visits(frames.detections(one_long_stay))
    assert rows(resolved.select("identity", "visit_num")) == [
        ("address", 3),
        ("device", 1),
    ]
    assert max(row_counts) <= 2 * len({mac for mac, _ in one_long_stay})
