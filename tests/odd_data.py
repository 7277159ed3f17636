"""Generate a small synthetic test archive made up mostly of edge cases.

Timestamps cluster around day, week and bucket boundaries before and after the Unix epoch. The data
includes duplicates, late arrivals, conflicting records, nulls and deliberately malformed lines.
"""

from __future__ import annotations

import json
from random import Random

DAY = 86400
MACS = [
    "02:00:00:00:00:0a",
    "02-00-00-00-00-0A",
    " 02000000000a",
    "",
    "a",
    "A",
    'q"\\\t',
    "é",
    "é",
    "￮",
    "😀",
    "12",
]
GAP_SECONDS = [
    0,
    1,
    30,
    59,
    60,
    119,
    120,
    121,
    121,
    150,
    180,
    200,
    239,
    239,
    240,
    241,
    900,
    901,
    3600,
]
STAY_SECONDS = [
    -60,
    0,
    1,
    60,
    60,
    180,
    181,
    300,
    1199,
    1200,
    1260,
    14400,
    14400,
    20000,
    2 * DAY + 60,
]
MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "[]",
    "7",
    "# restarted",
    '{"mac":"a","time":1',
    '{"mac":"a","time":1,"in_time":1,"num":1} x',
    '{"mac":"a","time":1}{"mac":"a","time":2}',
    '[{"mac":"a","time":1,"in_time":1,"num":1}]',
    '{"mac":"a","time":1,}',
    '{"mac":"a","time":NaN}',
    "{}",
    '{"MAC":"a","TIME":1,"IN_TIME":1}',
    '{"mac":12,"time":5,"in_time":5,"out_time":"6","stay_time":1.0,"num":true}',
    '{"mac":"a","time":1e3,"in_time":1.5}',
    '{"mac":"a","time":9223372036854775808}',
    '{"mac":"a","time":3,"time":"x","in_time":"x","in_time":3}',
    ' { "time" : 600 , "m\\u0061c" : "\\u0061", "relay": {"mac": "b", "time": 9}, "tags": [1, {}] } ',
]


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    visit_rows = visits(rng)
    logged_visits = visits(rng)
    visit_fields = ("mac", "in_time", "out_time", "stay_time")
    return {
        "detections": detections(rng),
        "visits": visit_rows,
        "people_flow": people_flow(rng, visit_rows),
        "detection_lines": _generate_raw_lines(
            rng, detections(rng), ("mac", "time"), ["a.log", "b.log"]
        ),
        "visit_lines": _generate_raw_lines(
            rng,
            logged_visits,
            visit_fields,
            ["a.txt", "_b c%+:.txt", "a.txt.bak", "D.TXT"],
        ),
        "flow_lines": _generate_raw_lines(
            rng, people_flow(rng, logged_visits), ("time", "num"), ["flow.json"]
        ),
        "probe_sightings": probe_sightings(rng),
    }


def detections(rng: Random) -> list[tuple]:
    sightings = [("once", 500), ("once", 500)]
    for _ in range(70):
        mac, time = rng.choice(MACS), _random_time_near_midnight(rng, days=5)
        for _ in range(rng.choice([1, 2, 5, 25])):
            sightings.append((mac, time))
            time += rng.choice(GAP_SECONDS)
    sightings += [
        (MACS[0], time + rng.randrange(90)) for time in range(-2 * DAY, 3 * DAY, 9000)
    ]
    sightings += [
        (MACS[0], time + rng.randrange(60))
        for time in range(DAY - 9000, DAY + 9000, 150)
    ]
    return _assign_delivery_batches(rng, sightings, period=DAY)


def probe_sightings(rng: Random) -> list[tuple]:
    probes = ["door", "Door", "till", "café", "", "￮", "😀", None]
    signals = [-60, -50, -50, None]
    return [
        (mac, probe, "radio", time, rng.choice(signals), 0, batch_no)
        for mac, time, batch_no in detections(rng)
        for probe in rng.choices(probes, k=rng.randint(1, 3))
    ]


def visits(rng: Random) -> list[tuple]:
    visit_rows = []
    for _ in range(220):
        start, stay = _random_time_near_midnight(rng, days=45), rng.choice(STAY_SECONDS)
        if 11 * DAY - 4000 <= start < 18 * DAY + 4000:
            continue
        group = rng.choice(
            [
                [rng.choice(MACS)],
                [MACS[0]],
                [f"guest{rng.randrange(40)}"],
                ["p1", "p2", "p3"],
            ]
        )
        for mac in rng.sample(group, rng.randint(max(len(group) - 1, 1), len(group))):
            visit_rows.append(
                (
                    mac,
                    start,
                    start + stay,
                    stay if rng.random() < 0.9 else rng.choice(STAY_SECONDS),
                )
            )
    visit_rows += [
        (mac, start, start + stay, stay)
        for (mac, start, *_), stay in zip(rng.sample(visit_rows, 45), STAY_SECONDS * 3)
    ]
    return _assign_delivery_batches(rng, visit_rows, period=7 * DAY)


def people_flow(rng: Random, visit_rows: list[tuple]) -> list[tuple]:
    starts = [row[1] for row in visit_rows if row[1] is not None]
    minutes = [
        start - (start - min(starts)) % 60 for start in rng.choices(starts, k=300)
    ]
    offsets = [0, 0, 0, -60, 60, 7]
    counts = [-1, 0, 1, 3, 8, 200]
    readings = [
        (minute + rng.choice(offsets), rng.choice(counts)) for minute in minutes
    ]
    return [_inject_nulls(rng, reading) for reading in readings]


def _random_time_near_midnight(rng: Random, days: int) -> int:
    midnight = rng.randrange(-2, days - 2) * DAY
    return midnight + rng.choice(
        [0, 0, 0, -1, 1, -60, 60, -300, 300, -3600, rng.randrange(-2000, 2000)]
    )


def _inject_nulls(rng: Random, row: tuple) -> tuple:
    return tuple(None if rng.random() < 0.02 else value for value in row)


def _assign_delivery_batches(
    rng: Random, rows: list[tuple], period: int
) -> list[tuple]:
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows_with_duplicates)
    return [
        (*_inject_nulls(rng, row), row[1] // period + rng.choice([0, 0, 0, 0, 1, 1, 3]))
        for row in rows_with_duplicates
    ]


def _generate_raw_lines(
    rng: Random, rows: list[tuple], fields: tuple[str, ...], files: list[str]
) -> list[tuple]:
    json_lines = [
        json.dumps(dict(zip(fields, row)), ensure_ascii=rng.random() < 0.5)
        for row in rows
    ]
    return [
        (rng.choice(files), line, 3 * index - 50)
        for index, line in enumerate(json_lines + 3 * MALFORMED_LINES)
    ]
