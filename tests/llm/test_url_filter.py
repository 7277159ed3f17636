"""All hosts and blocklist entries in these tests are synthetic."""

from __future__ import annotations

import random

from dwellflow.llm.url_filter import (
    ACTIONS,
    mark_blocked_captures,
    build_validity_intervals,
)
from tests.llm.support import has_python_udf, with_extra_columns
from tests.support import sort_rows, rows

ENTRIES_SCHEMA = "pattern string, action string, effective_at long"
CAPTURES_SCHEMA = "url string, fetched_at long"


def test_validity_intervals_end_at_next_change(frames):
    entries = [
        ("Bad.Example.", "block", 100),
        ("bad.example", "block", 100),
        ("https://bad.example/", "remove", 1_000_000),
        ("bad.example", "allow", 2_000_000),
        ("bad.example", "BLOCK", 2_000_000),
        ("bad.example/a//b/", "allow", -5),
        ("bad.example/a/b", "remove", -5),
        *[
            (None, "block", 1),
            ("", "block", 1),
            ("x.example", None, 1),
            ("x.example", "warn", 1),
        ],
        ("x.example", "block", None),
    ]
    assert rows(
        build_validity_intervals(
            with_extra_columns(frames.of(entries, ENTRIES_SCHEMA), "rule", "block")
        )
    ) == [
        ("bad.example", "block", 100, 1_000_000),
        ("bad.example", "block", 2_000_000, None),
        ("bad.example/a/b", "allow", -5, None),
    ]


def test_applies_most_specific_rule_as_of_fetch_time(frames):
    entries = [
        ("bad.example", "block", 100),
        ("bad.example", "remove", 200),
        ("ok.bad.example", "allow", 150),
        ("bad.example/docs", "allow", 0),
        ("[2001:db8::1]", "block", -(2**63)),
    ]
    expected = [
        ("http://bad.example/", 99, None, False),
        ("http://bad.example/", 100, "bad.example", True),
        ("http://bad.example/", 100, "bad.example", True),
        ("http://bad.example/", 199, "bad.example", True),
        ("http://bad.example/", 200, None, False),
        ("HTTPS://me@WWW.Bad.Example.:8080/x?y#z", 120, "bad.example", True),
        (
            "http://" + "a." * 5000 + "bad.example" + "/b" * 5000,
            120,
            "bad.example",
            True,
        ),
        ("http://notbad.example/", 120, None, False),
        ("http://bad.example@good.example/bad.example", 120, None, False),
        ("http://ok.bad.example/", 149, "bad.example", True),
        ("http://ok.bad.example/docs", 150, "ok.bad.example", False),
        ("bad.example/docs/1", 120, "bad.example/docs", False),
        ("bad.example/docsx", 120, "bad.example", True),
        ("http://[2001:db8::1]:80/", 2**63 - 1, "[2001:db8::1]", True),
        ("http://bad.example/", None, None, False),
        ("", 120, None, False),
        (None, 120, None, False),
    ]
    captures_df = with_extra_columns(
        frames.of(expected, CAPTURES_SCHEMA), "address", "time", "rule", "own_time"
    )
    result_df = mark_blocked_captures(captures_df, frames.of(entries, ENTRIES_SCHEMA))
    assert rows(result_df.select("url", "fetched_at", "rule", "blocked")) == sort_rows(
        expected
    )
    assert rows(result_df.select("address", "time", "own_time").distinct()) == [
        ("extra",) * 3
    ]
    assert not has_python_udf(result_df)


def test_frequently_updated_host_matches_changelog_replay(frames):
    rng = random.Random(1)
    entries = [
        ("hot.example", rng.choice(ACTIONS), rng.randrange(400) * 7001)
        for _ in range(300)
    ]
    times = [step * 7001 + offset for step in range(-2, 403) for offset in (-1, 0)]

    def is_blocked_at(time: int) -> bool:
        history = [
            (effective_at, ACTIONS.index(action))
            for _, action, effective_at in entries
            if effective_at <= time
        ]
        return bool(history) and ACTIONS[max(history)[1]] == "block"

    captures_df = frames.of(
        [("https://www.hot.example/a", time) for time in times], CAPTURES_SCHEMA
    )
    result_df = mark_blocked_captures(captures_df, frames.of(entries, ENTRIES_SCHEMA))
    assert rows(result_df.select("fetched_at", "blocked")) == [
        (time, is_blocked_at(time)) for time in times
    ]


def test_empty_tables(frames):
    captures_df = frames.of([("http://a.example", 1)], CAPTURES_SCHEMA)
    entries_df = frames.of([("a.example", "block", 0)], ENTRIES_SCHEMA)
    assert rows(
        mark_blocked_captures(
            captures_df, entries_df.limit(0), block_unlisted=True
        ).select("rule", "blocked")
    ) == [(None, True)]
    assert mark_blocked_captures(captures_df.limit(0), entries_df).isEmpty()
