from __future__ import annotations

from collections import Counter
from itertools import combinations, groupby
from random import Random

import pytest

from dwellflow.functions.clock import DAY
from dwellflow.reports.zones import frequent_routes, zone_transitions
from tests.support import rows

FRAME_SCHEMA = "mac string, time long, probe string, rssi long"
SAMPLE_FRAMES = [
    *[
        ("a", DAY - 100, "door", -50),
        ("a", DAY - 100, "yard", -50),
        ("a", DAY - 100, "café", None),
    ],
    *[("a", DAY - 70, "door", None), ("a", DAY - 70, None, -1)],
    *[
        ("a", DAY + 20, "till", -40),
        ("a", DAY + 20, "till", -40),
        ("a", DAY + 20, "door", -41),
    ],
    ("a", DAY + 140, "door", -(2**63)),
    *[("a", DAY + 261, "door", -50), ("a", DAY + 262, "yard", -50)],
    *[
        ("b", 0, "door", -50),
        ("b", 10, "till", -50),
        (None, 5, "yard", -50),
        ("b", None, "yard", -50),
    ],
]


def test_zone_transitions_are_counted_only_within_visits(frames):
    assert rows(zone_transitions(frames.of(SAMPLE_FRAMES, FRAME_SCHEMA))) == [
        ("door", "till", 2, 2, 50.0, 2 / 3),
        ("door", "yard", 1, 1, 1.0, 1 / 3),
        ("till", "door", 1, 1, 120.0, 1.0),
    ]


@pytest.mark.parametrize(
    "zones, visits, places",
    [("abcé😀", 40, 200), ("ab", 3, 60), ("abc", 1, 900), ("a", 0, 5)],
)
def test_frequent_routes_match_brute_force_subsequence_counts(
    frames, zones, visits, places
):
    rng = Random(visits)
    zone_sequences = [rng.choices(zones, k=rng.randint(6, 11)) for _ in range(visits)]
    support = Counter()
    for sequence in zone_sequences:
        path = [zone for zone, _ in groupby(sequence)]
        support.update(
            {
                route
                for length in range(3, len(path) + 1)
                for route in combinations(path, length)
            }
        )
    top_routes = sorted(
        support, key=lambda route: (-support[route], len(route), route)
    )[:places]

    sightings = [
        (f"device{visit_index % 7}", visit_index * DAY - 200 + 50 * step, zone, -50)
        for visit_index, sequence in enumerate(zone_sequences)
        for step, zone in enumerate(sequence)
    ]
    expected = [
        (rank, list(route), support[route]) for rank, route in enumerate(top_routes, 1)
    ]
    assert rows(frequent_routes(frames.of(sightings, FRAME_SCHEMA), places)) == expected
