"""Compare reports with hand-computed rows. Inputs fall on each boundary and one second away from it."""

from __future__ import annotations

import pytest

from dwellflow.functions.clock import DAY, HOUR, WEEK
from dwellflow.reports import entries, loyalty, periods, quality, stays
from dwellflow.sources import schemas
from tests.support import rows

# Three consecutive Mondays.
FIRST, SECOND, THIRD = 4 * DAY, 11 * DAY, 18 * DAY
WEEK_BOUNDARY_VISITS = [
    ("a", FIRST - 1, 180),
    ("a", FIRST, 181),
    ("b", FIRST + HOUR - 1, 1200),
    (None, FIRST + HOUR, 0),
]
BATCHED_DETECTIONS = [
    *[("a", 10_000, 1), ("a", 10_000, 1), (None, 99_999, 1)],
    *[("a", 10_000, 2), ("b", 6400, 2), ("b", 6399, 2), ("b", 6399, 2)],
    ("b", None, 3),
]


@pytest.fixture(scope="module")
def customers(frames):
    frequent_visits = [
        (FIRST, 180),
        (FIRST, 60),
        (FIRST + DAY - 1, 181),
        (SECOND - 1, 1200),
        (SECOND, 1199),
    ]
    other_visits = [
        ("b", FIRST + DAY, 60),
        ("b", THIRD, 300),
        ("c", SECOND, 60),
        ("c", THIRD, 0),
        (None, FIRST, 60),
    ]
    return frames.visits([("a", *visit) for visit in frequent_visits] + other_visits)


def test_device_visit_profile(customers):
    assert rows(loyalty.device_visit_profile(customers)) == [
        ("a", FIRST, SECOND, 4, 3, 1, 1, 2760, 7),
        ("b", FIRST + DAY, THIRD, 2, 2, 1, 0, 360, 0),
        ("c", SECOND, SECOND, 1, 1, 1, 0, 60, 7),
    ]


def test_return_gaps(customers):
    assert rows(loyalty.return_gaps(customers)) == [(1, 1, 1), (6, 1, 1), (13, 1, 1)]


def test_first_versus_repeat_visits(customers):
    assert rows(loyalty.first_versus_repeat_visits(customers)) == [
        (FIRST, False, 2, 0.0, 0.5, 690.5),
        (FIRST, True, 2, 1.0, 0.0, 120.0),
        (SECOND, False, 1, 0.0, 0.0, 1199.0),
        (SECOND, True, 1, 1.0, 0.0, 60.0),
        (THIRD, False, 1, 0.0, 0.0, 300.0),
    ]


def test_outlier_first_stay_does_not_affect_repeat_average(frames):
    visits = frames.visits([("a", 0, 2**62), ("a", 1, 60), ("a", 2, 180)])
    assert [row[-1] for row in rows(loyalty.first_versus_repeat_visits(visits))] == [
        120.0,
        2.0**62,
    ]


def test_weekly_cohort_retention(customers):
    assert rows(loyalty.weekly_cohort_retention(customers)) == [
        *[(FIRST, 0, 2, 2, 1.0), (FIRST, 1, 2, 1, 0.5), (FIRST, 2, 2, 1, 0.5)],
        *[(SECOND, 0, 1, 1, 1.0), (SECOND, 1, 1, 0, 0.0)],
    ]


def test_weekly_device_lifecycle(customers):
    expected = [(FIRST, 2, 0, 0, 0), (SECOND, 1, 1, 0, 1), (THIRD, 0, 0, 1, 2)]
    assert rows(loyalty.weekly_device_lifecycle(customers)) == expected


def test_weekly_top_devices(customers):
    expected = [
        (FIRST, 1, "a", 2, 3, 1561),
        (SECOND, 1, "a", 1, 1, 1199),
        (THIRD, 1, "b", 1, 1, 300),
    ]
    assert rows(loyalty.weekly_top_devices(customers, places=1)) == expected


def test_return_curve(customers):
    one_third = pytest.approx(1 / 3)
    assert rows(loyalty.return_curve(customers)) == [
        *[(days, 3, 0, 0.0) for days in range(1, 6)],
        *[(6, 3, 1, one_third), (7, 2, 0, one_third)],
        *[(days, 1, 0, one_third) for days in range(8, 13)],
        (13, 1, 1, 1.0),
    ]


def test_calendar_kpi_rollup(frames):
    sunday = (1, 1, 0, 180.0, 1)
    monday = (3, 1, 1, 1381 / 3, 2)
    assert rows(periods.calendar_kpi_rollup(frames.visits(WEEK_BOUNDARY_VISITS))) == [
        *[("day", FIRST - DAY, *sunday), ("day", FIRST, *monday)],
        *[
            ("hour", FIRST - HOUR, *sunday),
            ("hour", FIRST, 2, 0, 1, 690.5, 2),
            ("hour", FIRST + HOUR, 1, 1, 0, 0.0, 0),
        ],
        ("month", 0, 4, 2, 1, 390.25, 2),
        *[("week", FIRST - WEEK, *sunday), ("week", FIRST, *monday)],
    ]


def test_weekday_hour_profile(frames):
    assert rows(
        periods.weekday_hour_profile(
            frames.visits([*WEEK_BOUNDARY_VISITS, ("a", SECOND + 2 * HOUR, 60)])
        )
    ) == [
        *[
            (1, 0, 2, 1.0, 0.0, 690.5),
            (1, 1, 1, 0.5, 1.0, 0.0),
            (1, 2, 1, 0.5, 1.0, 60.0),
        ],
        (7, 23, 1, 1.0, 1.0, 180.0),
    ]


def test_trailing_period_kpis(frames):
    visits = frames.visits(
        (mac, time, 60)
        for mac, time in zip("aabac", (0, DAY, 2 * DAY - 1, 3 * DAY, 4 * DAY))
    )
    expected_by_day = [(1, 1, 0), (3, 2, 0), (2, 2, 1), (1, 1, 3), (2, 2, 2)]
    assert rows(periods.trailing_period_kpis(visits, [2])) == [
        (day * DAY, 2, *row) for day, row in enumerate(expected_by_day)
    ]


def test_daily_activity_levels(frames):
    expected_by_day = (
        [(1, 0, 0, 0)] * 7 + [(0, 1, 0, 0)] * 7 + [(0, 0, 1, 0)] * 14 + [(1, 0, 0, 1)]
    )
    levels = periods.daily_activity_levels(
        frames.visits([("a", DAY - 1, 60), ("b", 28 * DAY, 60)])
    )
    assert rows(levels) == [
        (day * DAY, *row) for day, row in enumerate(expected_by_day)
    ]


def test_unusual_hours(frames):
    times = (
        [0, HOUR, WEEK, WEEK + HOUR] + [2 * WEEK + HOUR - 1] * 6 + [2 * WEEK + HOUR] * 7
    )
    hours = periods.unusual_hours(frames.visits(("a", time, 60) for time in times))
    expected = [(2 * WEEK, 6, 1.0, 0.0, False), (2 * WEEK + HOUR, 7, 1.0, 0.0, True)]
    assert rows(hours.filter("visit_num > 1 OR is_unusual")) == expected


def test_daily_kpis_without_residents(frames):
    stays_by_mac = {"staff": [14_400] * 5, "almost": [14_400] * 4 + [14_399]}
    visits = frames.visits(
        (mac, day * DAY, stay)
        for mac in stays_by_mac
        for day, stay in enumerate(stays_by_mac[mac])
    )
    expected = [
        (day * DAY, 1, 1, 0.0, 1.0, stay)
        for day, stay in enumerate(stays_by_mac["almost"])
    ]
    assert rows(periods.daily_kpis_without_residents(visits)) == expected


def test_stay_distribution(frames):
    visits = frames.visits(
        (mac, 0, stay) for mac, stay in zip("aaabb", (-5, 0, 1, 60, 61))
    )
    assert rows(stays.stay_distribution(visits)) == [
        (0, 2, 1, 0.4),
        (1, 2, 2, 0.8),
        (2, 1, 1, 1.0),
    ]


def test_daily_stay_percentiles(frames):
    visits = frames.visits(
        [("a", DAY - 1, stay) for stay in range(1, 11)] + [("a", DAY, 7)]
    )
    assert rows(stays.daily_stay_percentiles(visits)) == [
        (0, 10, 5, 9, 10),
        (DAY, 1, 7, 7, 7),
    ]


def test_measured_come_in_rate(frames):
    detections = frames.heard(a=[0, 1000], b=[60, 2000], c=[61])
    assert rows(entries.measured_come_in_rate(detections)) == [
        (0, 2, 2, 1.0),
        (60, 1, 2, 0.5),
    ]


def test_slot_sensitivity(frames):
    expected = [
        (60, 3, 1, 3, 0, 30.0),
        (120, 2, 1, 2, 0, 120.0),
        (300, 1, 1, 0, 0, 750.0),
    ]
    assert (
        rows(
            entries.slot_sensitivity(
                frames.heard(a=[0, 120, 361, 5000]), [60, 120, 300]
            )
        )
        == expected
    )


def test_daily_entry_funnel(frames):
    almost_deep_times = range(0, 1081, 120)
    detections = frames.heard(
        once=[5],
        bounce=[0, 120],
        stay=[0, 120, 121],
        almost=almost_deep_times,
        deep=[*almost_deep_times, 1081],
        night=[DAY - 1, DAY],
    )
    assert rows(entries.daily_entry_funnel(detections)) == [
        (0, 6, 5, 3, 1),
        (DAY, 1, 0, 0, 0),
    ]


def test_new_returning_with_history(frames):
    detections = frames.heard(a=[DAY, 2 * DAY, 3 * DAY], b=[DAY, 3 * DAY])
    report = entries.new_returning_with_history(
        detections, frames.visits([("a", DAY - 1, 60), ("b", DAY, 60)])
    )
    assert rows(report) == [(DAY, 1, 1, 1), (2 * DAY, 0, 1, 0)]


def test_delivery_quality(frames):
    report = quality.delivery_quality(
        frames.of(BATCHED_DETECTIONS, schemas.DELIVERED_SIGHTING)
    )
    assert rows(report) == [(1, 3, 1, 1, 1, 0), (2, 4, 0, 2, 2, 2), (3, 1, 1, 0, 0, 0)]


def test_sighting_lateness(frames):
    report = quality.sighting_lateness(
        frames.of(BATCHED_DETECTIONS, schemas.DELIVERED_SIGHTING)
    )
    assert rows(report) == [(0, 3, 1, 0.5), (60, 1, 1, 4 / 6), (61, 2, 1, 1.0)]


def test_log_outages(frames):
    detections = frames.heard(a=[879, 1000], b=[880], c=[879], d=[1901, 2801])
    assert rows(quality.log_outages(detections)) == [(1000, 1901, 901, 2)]


def test_flow_coverage_gaps(frames):
    visits = frames.visits(("a", time, 60) for time in (0, 59, 60, 180, 181))
    assert rows(
        quality.flow_coverage_gaps(visits, frames.flow([(0, 5), (60, 0), (180, 2)]))
    ) == [(60, 120, 2, 2)]
