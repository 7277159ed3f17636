"""Tests for file jobs and loaders: outputs, rejected records, reruns and failure recovery.

The log lines are synthetic, and some are deliberately malformed.
"""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path
from random import Random

import pytest

from dwellflow import StayLimits
from dwellflow.plans import chain, jobs, loads
from dwellflow.reports import traffic
from dwellflow.sources import schemas
from dwellflow.sources.lines import read_lines
from dwellflow.sources.location import Location
from dwellflow.sources.outputs import JobOutputs
from tests import odd_data
from tests.support import (
    reference_closed_visits,
    sort_rows,
    read_output_records,
    rows,
    stopped_at,
    write_lines,
)

VALID_DETECTIONS = [
    (mac, time)
    for mac, time, _ in odd_data.detections(Random(3))
    if None not in (mac, time)
]
INVALID_LINES = ["", "restarted", '{"mac":"a"', '{"mac":"a","time":"5","in_time":"5"}']
REPORTS = (
    jobs.PEOPLE_FLOW,
    jobs.DAILY_KPIS,
    jobs.COME_IN_RATE,
    jobs.BOUNCE_RATE,
    jobs.DEPARTURES,
)


def visit(in_time: int, stay: int = 60) -> dict:
    return {
        "mac": "a",
        "in_time": in_time,
        "out_time": in_time + stay,
        "stay_time": stay,
    }


def list_part_files(directory: Path) -> set[str]:
    return {part.name for part in directory.glob("part-*")}


@pytest.fixture(scope="module")
def log(tmp_path_factory) -> str:
    log_dir = tmp_path_factory.mktemp("log")
    lines = [{"mac": mac, "time": time} for mac, time in VALID_DETECTIONS]
    write_lines(log_dir / "monday.log", lines[::2] + INVALID_LINES)
    write_lines(log_dir / "tuesday.log", lines[1::2])
    return str(log_dir)


def test_standalone_jobs_match_chained_pipeline(spark, log, tmp_path):
    standalone_dir = tmp_path / "single"
    chained_dir = tmp_path / "chained"
    visits_path = str(standalone_dir / jobs.VISITS)
    flow_path = str(standalone_dir / jobs.PEOPLE_FLOW)
    assert jobs.extract_visits_job(spark, log, str(standalone_dir)).rejected == {
        "log": len(INVALID_LINES)
    }
    assert jobs.people_flow_job(spark, log, str(standalone_dir)).rejected == {
        "log": len(INVALID_LINES)
    }
    assert jobs.come_in_rate_job(
        spark, visits_path, flow_path, str(standalone_dir)
    ).rejected == {"visits": 0, "people_flow": 0}
    for job in (jobs.daily_kpis_job, jobs.bounce_rate_job, jobs.departures_job):
        assert job(spark, visits_path, str(standalone_dir)).rejected == {"visits": 0}
    assert chain.log_to_reports_job(spark, log, str(chained_dir)).rejected == {
        "log": len(INVALID_LINES)
    }

    for output_dir in (standalone_dir, chained_dir):
        assert sort_rows(
            record.values() for record in read_output_records(output_dir / jobs.VISITS)
        ) == reference_closed_visits(VALID_DETECTIONS)
    for name in REPORTS:
        report = read_output_records(standalone_dir / name)
        assert report and report == sorted(report, key=lambda record: record["time"])
        assert report == read_output_records(chained_dir / name)


def test_resumed_pipeline_reuses_completed_outputs_until_config_or_input_changes(
    spark, tmp_path
):
    log_dir = str(tmp_path / "log")
    output_dir = tmp_path / "out"
    write_lines(
        tmp_path / "log/a.log", [{"mac": "a", "time": time} for time in (0, 100, 1000)]
    )
    with stopped_at(traffic, "bounce_rate"):
        chain.log_to_reports_job(spark, log_dir, str(output_dir))
    completed_parts = {
        name: list_part_files(output_dir / name) for name in (jobs.VISITS, *REPORTS[:3])
    }
    assert not (output_dir / jobs.BOUNCE_RATE).exists()

    chain.log_to_reports_job(spark, log_dir, str(output_dir))
    assert all(
        parts and list_part_files(output_dir / name) == parts
        for name, parts in completed_parts.items()
    )
    assert read_output_records(output_dir / jobs.BOUNCE_RATE) == [
        {"time": 0, "jump_rate": 1.0, "jump_num": 1, "visit_num": 1}
    ]

    chain.log_to_reports_job(
        spark, log_dir, str(output_dir), limits=StayLimits(bounce=60)
    )
    assert read_output_records(output_dir / jobs.BOUNCE_RATE)[0]["jump_num"] == 0
    write_lines(tmp_path / "log/b.log", [{"mac": "a", "time": 5000}])
    chain.log_to_reports_job(
        spark, log_dir, str(output_dir), limits=StayLimits(bounce=60)
    )
    assert len(read_output_records(output_dir / jobs.VISITS)) == 2


def test_rerun_overwrites_output_and_interrupted_run_preserves_it(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    report_dir = tmp_path / "out" / jobs.DEPARTURES
    first_input = write_lines(tmp_path / "first.json", [visit(0)])
    second_input = write_lines(tmp_path / "second.json", [visit(9)])
    jobs.departures_job(spark, first_input, output_dir)
    with stopped_at(Location, "move_to"):
        jobs.departures_job(spark, second_input, output_dir)
    assert read_output_records(report_dir) == [{"time": 60, "num": 1}]
    with stopped_at(Location, "move_to", after_call=True):
        jobs.departures_job(spark, second_input, output_dir)
    jobs.departures_job(spark, second_input, output_dir)
    assert read_output_records(report_dir) == [{"time": 69, "num": 1}]


def test_recovers_from_failure_during_output_swap(spark, tmp_path, monkeypatch):
    original_move_to = Location.move_to

    def fail_on_final_move(source: Location, target: Location) -> None:
        if target.uri == str(tmp_path / "numbers"):
            raise RuntimeError("stopped on purpose")
        original_move_to(source, target)

    JobOutputs(spark, str(tmp_path)).write_json_lines("numbers", spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(Location, "move_to", fail_on_final_move)
        JobOutputs(spark, str(tmp_path)).write_json_lines("numbers", spark.range(2))
    assert rows(
        JobOutputs(spark, str(tmp_path)).read_json_lines("numbers", "id long")
    ) == [(0,), (1,)]


def test_handles_subdirectories_crlf_and_min_timestamp(spark, tmp_path):
    min_time = -(2**63)
    write_lines(
        tmp_path / "log/a.log",
        [json.dumps({"mac": "a", "time": min_time}) + "\r", "\r"],
    )
    write_lines(tmp_path / "log/late/b.log", [{"mac": "a", "time": 0}])
    log_dir = str(tmp_path / "log")
    output_dir = str(tmp_path / "out")
    assert rows(jobs.extract_visits_job(spark, log_dir, output_dir).rows) == [
        ("a", min_time, min_time + 60, 60)
    ]
    statuses = loads.load_detection_log(
        read_lines(spark, log_dir), output_dir
    ).rows.select("file_name", "status")
    assert rows(statuses) == [("a.log", "blank"), ("a.log", "ok"), ("b.log", "ok")]


@pytest.mark.parametrize(
    "repair_clocks, starts", [(False, [33, 1_747_000_900]), (True, [1_747_000_000])]
)
def test_clock_repair_is_opt_in(spark, tmp_path, repair_clocks, starts):
    lines = [
        {"mac": "a", "time": time} for time in (33, 1_747_000_000_500, 1_747_000_900)
    ]
    log_path = write_lines(tmp_path / "a.log", lines)
    visits = jobs.extract_visits_job(
        spark, log_path, str(tmp_path), repair_clocks=repair_clocks
    ).rows
    assert [row[1] for row in rows(visits)] == starts


def test_suffix_filter_applies_to_directories_but_not_globs(spark, tmp_path):
    for name in ("a b+%.txt", "a.txt.bak", "b.tmp", "C.TXT"):
        write_lines(tmp_path / name, [visit(0)])
    assert rows(read_lines(spark, str(tmp_path), ".txt").select("file_name")) == [
        ("a b+%.txt",)
    ]
    assert rows(read_lines(spark, f"{tmp_path}/*.tmp", ".txt").select("file_name")) == [
        ("b.tmp",)
    ]


def test_every_log_line_is_loaded_or_quarantined(spark, log, tmp_path):
    for _ in range(2):
        assert loads.load_detection_log(
            read_lines(spark, log), str(tmp_path)
        ).rejected == {"log": len(INVALID_LINES)}
    assert rows(
        spark.read.parquet(str(tmp_path / "detections")).select("mac", "time")
    ) == sorted(VALID_DETECTIONS)
    assert rows(spark.read.parquet(str(tmp_path / "detections_quarantine"))) == [
        ("monday.log", line, status)
        for line, status in zip(
            INVALID_LINES, ["blank", "malformed", "malformed", "bad_time"]
        )
    ]


def test_loading_visit_files_is_idempotent(spark, tmp_path):
    lines = read_lines(
        spark,
        write_lines(
            tmp_path / "a.txt", [visit(5), visit(5), {"in_time": 7}, *INVALID_LINES]
        ),
    )
    for _ in range(2):
        assert rows(loads.load_visit_files(lines, str(tmp_path)).rows) == [
            ("a.txt", 7, 3, 1, 3, 1, 5, 7)
        ]
    assert spark.read.parquet(str(tmp_path / "visit_table")).count() == 3
    assert spark.read.parquet(str(tmp_path / "visit_table_quarantine")).count() == 4


def test_invalid_counter_readings_are_quarantined(spark, tmp_path):
    readings = [{"time": 1, "num": num} for num in (4, 0, -1)]
    loaded = loads.load_people_flow(
        read_lines(spark, write_lines(tmp_path / "flow.json", readings)), str(tmp_path)
    )
    assert rows(loaded.rows) == [(1, 0, 2, True)]
    quarantine = spark.read.parquet(str(tmp_path / "flow_lookup_quarantine"))
    assert rows(quarantine) == [("flow.json", json.dumps(readings[2]), "bad_num")]


def test_visit_export_round_trips_losslessly(frames, tmp_path):
    macs = [*odd_data.MACS, None, "line\nbreak\r ", "\x00", "x" * 20_000]
    visits = 2 * [(mac, -(2**63), None, 2**63 - 1) for mac in macs] + [
        (None, None, None, None)
    ]
    for _ in range(2):
        exported = loads.export_visits_json(
            frames.of(visits, schemas.VISIT), str(tmp_path)
        )
    assert rows(exported.drop("line")) == sort_rows(visits)
    written = read_output_records(tmp_path / jobs.VISITS)
    assert Counter(tuple(record.values()) for record in written) == Counter(visits)
    assert all(list(record) == schemas.VISIT.names for record in written)
