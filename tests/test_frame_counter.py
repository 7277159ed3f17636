"""Tests for linking MAC addresses by frame counter. All addresses and frames are synthetic."""

from __future__ import annotations

from itertools import count, pairwise
from random import Random

import pytest

from dwellflow.models.frame_counter import HandoverConfig, link_by_frame_counter
from tests.support import rows

FRAME_SCHEMA = "mac string, time long, seq long, fingerprint string"


def address(number: int) -> str:
    return (b"\x02" + number.to_bytes(5, "big")).hex(":")


def crowd(
    num_phones: int, kinds: int, third_alike: bool = False
) -> tuple[list[tuple], set[tuple[str, str]]]:
    """Generate frames and ground-truth handovers for phones that arrive within one hour."""
    rng = Random(num_phones)
    address_ids = count()
    records = []
    handovers = set()
    for phone in range(num_phones):
        time = rng.randrange(3600)
        seq = rng.randrange(4096)
        fingerprint = f"kind {int(kinds * rng.random() ** 2)}"
        fingerprint = "alike" if third_alike and phone % 3 == 0 else fingerprint
        chain = [address(next(address_ids)) for _ in range(rng.randint(1, 6))]
        handovers.update(pairwise(chain))
        for mac in chain:
            for _ in range(rng.randint(1, 3)):
                time = time + rng.randint(1, 240)
                seq = (seq + rng.randint(1, 16)) % 4096
                records.append((mac, time, seq, fingerprint))
    return records, handovers


def test_handles_chains_wraparound_ties_and_invalid_rows(frames):
    # Each frame is (address number, time, counter). The case name doubles as the fingerprint.
    cases = {
        "every frame": [
            (3, 10, 4080),
            (2, 20, 4090),
            (2, 20, 5),
            (1, 20, 9),
            (1, 20, 9),
            (1, None, 50),
        ],
        "tie": [(4, 0, 100), (5, 10, 105), (6, 10, 105)],
        "one sooner, one nearer": [(7, 0, 100), (8, 10, 120), (9, 20, 110)],
        "step too long": [(10, 0, 100), (11, 1, 228), (12, 2, 357)],
        "pause too long": [(13, 0, 1), (14, 900, 2), (15, 1801, 3)],
        "odd": [(16, 5, None), (17, -(2**63), 1), (18, 2**63 - 1, 2)],
        None: [(19, 0, 1), (20, 1, 2)],
    }
    records = [
        (address(number), time, seq, fingerprint)
        for fingerprint, case_frames in cases.items()
        for number, time, seq in case_frames
    ]
    records += [
        (address(3).replace(":", "-"), 10, 4080, None),
        ("00:00:00:00:00:01", 1, 101, "tie"),
        (None, 1, 1, "tie"),
    ]
    links = link_by_frame_counter(frames.of(records, FRAME_SCHEMA)).select(
        "mac", "device_mac", "next_mac", "status"
    )

    expected = {
        number: (address(number), None, "no_candidate") for number in range(1, 21)
    }
    expected |= {
        number: (address(number), None, "ambiguous") for number in range(4, 10)
    }
    for chain in ([3, 2, 1], [10, 11], [13, 14]):
        next_macs = [*map(address, chain[1:]), None]
        expected |= {
            number: (address(chain[0]), next_mac, "linked")
            for number, next_mac in zip(chain, next_macs)
        }
    assert rows(links) == [
        (address(number), *result) for number, result in expected.items()
    ]


@pytest.mark.parametrize(
    "phones, precision, recall",
    [(100, 0.99, 0.95), (1000, 0.99, 0.9), (10_000, 0.95, 0.7)],
)
def test_meets_precision_and_recall_thresholds_at_scale(
    frames, phones, precision, recall, record_property
):
    records, handovers = crowd(phones, kinds=2000)
    links = rows(
        link_by_frame_counter(frames.of(records, FRAME_SCHEMA)).select(
            "mac", "next_mac"
        )
    )
    assert [mac for mac, _ in links] == sorted({frame[0] for frame in records})
    predicted = {link for link in links if link[1]}
    true_positives = len(predicted & handovers)
    record_property(
        "precision_and_recall",
        (true_positives / len(predicted), true_positives / len(handovers)),
    )
    assert true_positives >= precision * len(
        predicted
    ) and true_positives >= recall * len(handovers)


def test_oversized_fingerprint_group_is_ambiguous(frames):
    rng = Random(0)
    records = [
        (address(number), rng.randrange(3600), rng.randrange(4096), "kind")
        for number in range(20_000)
    ]
    assert rows(
        link_by_frame_counter(frames.of(records, FRAME_SCHEMA))
        .groupBy("status")
        .count()
    ) == [("ambiguous", 20_000)]


def test_both_handover_addresses_are_ambiguous_above_density_limit(frames):
    # Keys are (addresses first seen in hour two, last-seen time of an address from hour one, time gap, counter step).
    cases = {
        (120, 3700, 120, 16): ("linked", "linked"),
        (121, 3700, 120, 16): ("ambiguous", "ambiguous"),
        (1700, 3700, 0, 1): ("linked", "linked"),
        (1701, 3700, 0, 1): ("ambiguous", "ambiguous"),
        (121, 2700, 900, 1): ("ambiguous", "ambiguous"),
        (121, 2699, 901, 1): ("no_candidate", "ambiguous"),
    }
    macs = map(address, count())
    records = []
    mac_pairs = {}
    for case in cases:
        (size, end, gap, step), fingerprint = case, str(case)
        old_mac, new_mac = mac_pairs[case] = next(macs), next(macs)
        records += [
            (old_mac, 2000, 90, fingerprint),
            (old_mac, end, 100, fingerprint),
            (new_mac, end + gap, 100 + step, fingerprint),
        ]
        records += [(next(macs), 7000, 2000, fingerprint) for _ in range(size - 1)]
    status_by_mac = dict(
        rows(
            link_by_frame_counter(frames.of(records, FRAME_SCHEMA)).select(
                "mac", "status"
            )
        )
    )
    assert {
        case: (status_by_mac[old_mac], status_by_mac[new_mac])
        for case, (old_mac, new_mac) in mac_pairs.items()
    } == cases


@pytest.mark.parametrize("phones", [1000, 10_000])
def test_skewed_fingerprint_is_linked_or_ambiguous(frames, phones, record_property):
    records, handovers = crowd(phones, kinds=2000, third_alike=True)
    links = rows(
        link_by_frame_counter(frames.of(records, FRAME_SCHEMA)).select(
            "mac", "next_mac", "fingerprint", "status"
        )
    )
    assert [mac for mac, *_ in links] == sorted({frame[0] for frame in records})
    assert {status for *_, fingerprint, status in links if fingerprint == "alike"} <= {
        "linked",
        "ambiguous",
    }
    predicted = {link[:2] for link in links if link[1]}
    true_positives = len(predicted & handovers)
    record_property(
        "precision_and_recall",
        (true_positives / len(predicted), true_positives / len(handovers)),
    )
    assert true_positives >= 0.99 * len(predicted)


def test_empty_input_and_invalid_config(frames):
    assert link_by_frame_counter(frames.of([], FRAME_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="divide"):
        HandoverConfig(longest_step=100)
