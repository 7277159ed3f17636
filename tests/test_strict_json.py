"""Compare JSON line parsing in Spark against Python's json module.

All input lines are synthetic, and most are intentionally corrupted.
"""

from __future__ import annotations

import json
from collections import Counter
from random import Random

import pytest

from dwellflow.reports.quality import schema_profile
from dwellflow.sources.lines import SIGHTING_LINES
from tests.odd_data import MALFORMED_LINES
from tests.support import rows

SEED_LINES = [
    '{"mac":"aa:bb","time":17}',
    '{"time":-9223372036854775808,"mac":"","rssi":-7.5e1}',
    '{"mac":"true","time":9223372036854775807,"asleep":false}',
    '{"mac":"a\\"b\\\\","time":-0,"note":"}{\\\\\\""}',
    '{"mac":"1","mac":1,"time":2,"time":null}',
    '{"mac":[{"a":1,"a":2}],"time":{"b":[]},"end":""}',
    '{"mac":" x ","time":" 5"," mac":"y","_error":"z","":0}',
    '{"mac":1e999,"time":"5","a\\" b":"é川😀"}',
    '{"mac":"a","time":1},{"end":""}]}',
    "{'mac':'a','time':1}",
    *MALFORMED_LINES,
]
FRAGMENTS = [
    *'{}[]",:\\ \t\r0159.eE-+/',
    "null",
    "true",
    '"mac"',
    '"time"',
    ',"mac":',
    ',"time":',
]
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


@pytest.fixture(scope="module")
def lines() -> list[str]:
    rng, corpus = Random(0), set(SEED_LINES)
    while len(corpus) < 20_000:
        line = rng.choice(SEED_LINES)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", rng.choice(FRAGMENTS)])
                + line[pos + rng.choice([0, 1, 1, 4]) :]
            )
        corpus.add(line)
    return sorted(corpus)


def parse_json_object(line: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_json_type(value: object) -> str:
    if type(value) is int and -(2**63) <= value < 2**63:
        return "integer"
    return JSON_TYPE_NAMES.get(type(value), "number")


def reference_parse_line(line: str) -> tuple:
    record = parse_json_object(line)
    if record is None:
        return line, None, None, "malformed" if line.strip(" \t") else "blank"
    mac = record["mac"] if get_json_type(record.get("mac")) == "string" else None
    time = record["time"] if get_json_type(record.get("time")) == "integer" else None
    return (
        line,
        mac,
        time,
        "bad_mac" if mac is None else "bad_time" if time is None else "ok",
    )


def test_parsed_fields_and_status_match_reference(frames, lines):
    parsed = rows(SIGHTING_LINES.parse(frames.of(zip(lines), "line string")))
    assert [row for row in parsed if row != reference_parse_line(row[0])] == []
    assert len(parsed) == len(lines)
    assert {row[3] for row in parsed} == {
        "ok",
        "blank",
        "malformed",
        "bad_mac",
        "bad_time",
    }


def test_schema_profile(frames, lines):
    expected = Counter(
        (name, get_json_type(value))
        for line in lines
        for name, value in (parse_json_object(line) or {}).items()
    )
    profile = rows(schema_profile({"log": frames.of(zip(lines), "line string")}))
    assert {
        (field, json_type): count for _, field, json_type, count in profile
    } == expected
