"""Example-based tests for the time-bucketed reports and their column expressions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.sql import functions as F

from dwellflow import (
    Grid,
    StayLimits,
    bounce_rate,
    come_in_rate,
    daily_kpis,
    departures,
    passer_flow,
    register_views,
)
from dwellflow.functions import clock
from dwellflow.functions.addresses import is_private_mac, standard_mac
from dwellflow.functions.measures import rounded_ratio
from dwellflow.reports.probes import repair_timestamps
from dwellflow.reports.traffic import count_arrivals
from tests.support import rows


@pytest.fixture
def three_arrivals(frames):
    return frames.visits([("a", 1000, 60), ("b", 1060, 60), ("c", 1061, 60)])


def test_boundary_arrival_counts_in_both_closed_buckets(three_arrivals):
    assert rows(count_arrivals(three_arrivals)) == [(1000, 2), (1060, 2)]
    assert rows(count_arrivals(three_arrivals, closed=False)) == [(1000, 1), (1060, 2)]


@pytest.mark.parametrize(
    "readings, rates",
    [
        ([(1000, 8), (1060, 5)], [0.25, 0.4]),
        ([(1000, 8), (1061, 5)], [0.25, None]),
        ([(1000, 0), (1060, 1)], [None, 2.0]),
        ([(1000, 8), (1000, 4), (1000, -1), (1060, None), (None, 3)], [0.5, None]),
    ],
)
def test_come_in_rate(frames, three_arrivals, readings, rates):
    assert rows(come_in_rate(three_arrivals, frames.flow(readings))) == [
        (1000, 2, rates[0]),
        (1060, 2, rates[1]),
    ]


def test_daily_kpis(frames):
    visits = frames.visits(
        [("a", 0, 60), ("b", 100, 180), ("a", 86400, 1260), ("c", 300000, 300)]
    )
    expected = [
        (0, 0.67, 0.33, 500.0, 2, 0, 3),
        (86400, 0.0, 1.0, 1260.0, 0, 1, 1),
        (259200, 0.0, 0.0, 300.0, 1, 0, 1),
    ]
    assert rows(daily_kpis(visits)) == expected
    assert rows(daily_kpis(visits, emit_empty=True)) == [
        *expected[:2],
        (172800, None, None, None, 0, 0, 0),
        expected[2],
    ]


def test_daily_kpis_count_boundary_device_as_new_on_earlier_day_and_exclude_zero_stays(
    frames,
):
    report = daily_kpis(frames.visits([("passer", 0, 0), ("edge", 86400, 60)]))
    assert rows(report.select("time", "new_num", "old_num", "customer_num")) == [
        (0, 1, 0, 2),
        (86400, 0, 1, 1),
    ]


def test_bounce_rate(frames):
    visits = frames.visits(
        [("a", 0, 60), ("b", 10, 180), ("c", 20, 181), ("d", 700, 300)]
    )
    assert rows(bounce_rate(visits)) == [(0, 0.67, 2, 3), (600, 0.0, 0, 1)]
    assert rows(bounce_rate(visits, step=1000, limits=StayLimits(bounce=60))) == [
        (0, 0.25, 1, 4)
    ]


def test_departure_anchors(frames):
    visits = frames.visits([("a", 100, 4900), ("b", 200, 200), ("c", 300, 4900)])
    assert rows(departures(visits)) == [(5000, 2)]
    assert rows(departures(visits, anchor="min_out")) == [
        (400, 1),
        (4900, 2),
        (5200, 1),
    ]
    assert rows(departures(visits.filter("mac != 'c'"))) == []
    with pytest.raises(ValueError):
        departures(visits, anchor="last_in")


def test_passer_flow_counts_distinct_devices_within_the_grid(frames):
    detections = frames.heard(
        a=[1000, 1030], b=[1060], c=[1090], early=[999], last_edge=[1120], late=[1121]
    )
    assert rows(passer_flow(detections, Grid.spanning(1000, 1061, 60))) == [
        (1000, 2),
        (1060, 3),
    ]


def test_rounded_ratio_rounds_half_up(frames):
    cases = [
        (0, 0, None),
        (1, 8, 0.13),
        (1, 200, 0.01),
        (1, 2**63 - 1, 0.0),
        (29, 200, 0.15),
        (201, 200, 1.01),
    ]
    assert (
        rows(
            frames.of(cases, "part long, whole long").select(
                "*", rounded_ratio("part", "whole")
            )
        )
        == cases
    )


def test_calendar_functions_match_datetime(frames):
    def reference_date_parts(time: int) -> tuple:
        dt = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=time)
        day = dt.replace(hour=0, minute=0, second=0)
        period_starts = (day, day - timedelta(day.weekday()), day.replace(day=1))
        return (
            time,
            *(int(start.timestamp()) for start in period_starts),
            dt.isoweekday(),
            dt.hour,
        )

    rng = Random(0)
    times = sorted(
        {-1, 0, 951_782_400, *(rng.randrange(-(10**10), 10**11) for _ in range(500))}
    )
    date_funcs = (
        clock.day_start,
        clock.week_start,
        clock.month_start,
        clock.weekday,
        clock.hour_of_day,
    )
    actual = frames.of(zip(times), "time long").select(
        "time", *(func("time") for func in date_funcs)
    )
    assert rows(actual) == [reference_date_parts(time) for time in times]


def test_mac_normalization_and_private_mac_detection(frames):
    cases = [
        (" 0a1B-2c:3d\t4e5f", "0a:1b:2c:3d:4e:5f", True),
        ("08:1b:2c:3d:4e:5f", "08:1b:2c:3d:4e:5f", False),
        ("0a:1b:2c:3d:4e", None, False),
        ("0a:1b:2c:3d:4e:5f\n", None, False),
        ("0a：1b:2c:3d:4e:5f", None, False),
    ]
    assert (
        rows(
            frames.of(cases, "mac string").select(
                "mac", standard_mac("mac"), is_private_mac("mac")
            )
        )
        == cases
    )


def test_repair_timestamps_converts_milliseconds_and_nulls_invalid_values(frames):
    detections = frames.heard(
        milliseconds=[1_747_000_000_999], sound=[1_747_000_000], unset=[33]
    )
    expected = [
        ("milliseconds", 1_747_000_000),
        ("sound", 1_747_000_000),
        ("unset", None),
    ]
    assert rows(repair_timestamps(detections)) == expected


def test_register_views_replaces_views_and_supports_global_temp_views(
    spark, frames, three_arrivals
):
    register_views(frames.heard(old=[1]), three_arrivals, frames.flow([]))
    register_views(
        frames.heard(new=[2]), three_arrivals, frames.flow([]), across_sessions=True
    )
    assert rows(spark.sql("SELECT * FROM data")) == [("new", 2)]
    assert (
        spark.newSession().table("global_temp.visit").agg(F.max("in_time")).first()[0]
        == 1061
    )
