"""Test that approximate results stay within their stated error bounds."""

from __future__ import annotations
from collections import Counter, defaultdict

import pytest

from dwellflow.queries import sightings
from dwellflow.queries.shared_sql import VALID_SIGHTINGS
from dwellflow.reports import devices
from tests.support import rows, fetch_sql_rows

DAY = 86400


@pytest.fixture(params=["medium_archive", "odd_archive", "empty_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_grouped_rows(archive: str, sql: str) -> dict[int, list]:
    groups = defaultdict(list)
    for key, value in fetch_sql_rows(archive, sql):
        groups[key].append(value)
    return dict(groups)


def approx_count(count: int, scale: int | None = None):
    return pytest.approx(count, abs=max(3, 0.05 * (count if scale is None else scale)))


def assert_heavy_hitters(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    macs = {mac for mac, *_ in actual}
    assert {
        mac for mac, count in exact_counts.items() if count >= 0.001 * total
    } <= macs
    assert all(exact_counts[mac] >= 0.0005 * total for mac in macs)
    assert actual == [
        (mac, pytest.approx(exact_counts[mac], abs=0.0005 * total), total)
        for mac in sorted(macs)
    ]


def test_samples_ten_percent_of_devices_with_full_history(spark, archive):
    all_devices = fetch_sql_rows(
        archive,
        f"SELECT mac, count(*), min(time), max(time) FROM {VALID_SIGHTINGS} GROUP BY mac",
    )
    sampled = rows(sightings.sample_devices(spark, archive))
    assert set(sampled) <= set(all_devices)
    assert len(sampled) == pytest.approx(
        len(all_devices) / 10, abs=1.5 * len(all_devices) ** 0.5 + 1
    )


def test_device_sampling_depends_only_on_mac(frames):
    def sample_ids(device_ids: range, time: int) -> set[int]:
        sample = devices.sample_devices(
            frames.detections((str(device_id), time) for device_id in device_ids)
        )
        return {int(mac) for mac, _ in rows(sample)}

    assert (
        {device_id for device_id in sample_ids(range(1000), time=1) if device_id % 2}
        == sample_ids(range(999, 0, -2), time=2)
        != set()
    )
