from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from dwellflow.cli import COMMANDS, main
from dwellflow.sources.archive import TABLE_SCHEMAS
from tests.support import to_arrow_table, read_output_records, rows, write_lines

TABLES = {
    "detections": [("a", 0, 1), ("a", 200, 1), ("a", 5000, 1)],
    "visits": [("a", 0, 60, 60, 1), (None, 5, 65, 60, 1)],
    "people_flow": [(0, 4)],
    "probe_sightings": [("a", "door", "radio", 5, -50, 0, 1)],
}
# Maps each command to its input paths and the summary it is expected to print.
CLI_CASES = {
    "extract-visits": (["detections.txt"], {"rejected": {"log": 1}}),
    "people-flow": (["detections.txt"], {"rejected": {"log": 1}}),
    "daily-kpis": (["visits.txt"], {"rejected": {"visits": 1}}),
    "come-in-rate": (
        ["visits.txt", "people_flow.txt"],
        {"rejected": {"visits": 1, "people_flow": 1}},
    ),
    "bounce-rate": (["visits.txt"], {"rejected": {"visits": 1}}),
    "departures": (["visits.txt"], {"rejected": {"visits": 1}}),
    "log-to-reports": (["detections.txt"], {"rejected": {"log": 1}}),
    "load-log": (["detections.txt"], {"rejected": {"log": 1}}),
    "load-visits": (["visits.txt"], {"rejected": {"visits": 1}}),
    "load-people-flow": (["people_flow.txt"], {"rejected": {"people_flow": 1}}),
    "upsert-visits": (["visits.parquet"], {"rejected": {"deliveries": 1}}),
    "update-visits": (["detections.parquet"], {"rejected": {"deliveries": 0}}),
    "update-daily-kpis": (["visits.parquet"], {"rejected": {"deliveries": 1}}),
    "stream-log": (["detections.txt"], {"epoch": 0}),
    "stream-bounce-rate": (["visits.parquet"], {"epoch": 0}),
    "stream-come-in-rate": (["visits.parquet", "people_flow.parquet"], {"epoch": 0}),
    "stream-arrivals-departures": (["visits.parquet"], {"epoch": 0}),
    "stream-new-returning": (
        ["visits.parquet"],
        {"epoch": 0, "first_open_delivery": 1},
    ),
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    """Write each table as a Parquet dataset and as a JSON Lines folder that includes one blank line."""
    folder = tmp_path_factory.mktemp("inputs")
    for name, data in TABLES.items():
        table = to_arrow_table(data, TABLE_SCHEMAS[name])
        pq.write_to_dataset(table, folder / f"{name}.parquet")
        write_lines(folder / f"{name}.txt" / "all.txt", [*table.to_pylist(), ""])
    return folder


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: object) -> dict:
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.mark.parametrize("command", CLI_CASES)
def test_job_commands_print_summary(run, inputs, tmp_path, command):
    sources, expected_summary = CLI_CASES[command]
    assert (
        run(command, *(inputs / source for source in sources), tmp_path)
        == expected_summary
    )


@pytest.mark.parametrize("job", ["visits", "people-flow"])
def test_sighting_streams_can_be_drained(run, inputs, tmp_path, job):
    options = ("--allowed-lateness", 9, "--land-whole")
    assert (
        run(f"stream-{job}", inputs / "detections.parquet", tmp_path, *options)[
            "late_rows"
        ]
        == 0
    )
    assert run(f"drain-{job}", tmp_path)["drained"]
    assert run("status", tmp_path)["settings"]["allowed_lateness"] == 9


def test_rejects_store_owned_by_another_job(run, inputs, tmp_path):
    run("stream-visits", inputs / "detections.parquet", tmp_path)
    for other_command in (
        ["drain-people-flow"],
        ["upsert-visits", inputs / "visits.parquet"],
    ):
        with pytest.raises(ValueError, match="stream_visits"):
            run(*other_command, tmp_path)


def test_options_override_default_rules(run, inputs, tmp_path):
    run("bounce-rate", inputs / "visits.txt", tmp_path, "--step", 3, "--bounce", 59)
    assert [
        (record["time"], record["jump_num"])
        for record in read_output_records(tmp_path / "bounce_rate")
    ] == [(0, 0), (3, 0)]
    run("extract-visits", inputs / "detections.txt", tmp_path, "--slot", 300)
    assert read_output_records(tmp_path / "visits") == [
        {"mac": "a", "in_time": 0, "out_time": 450, "stay_time": 450}
    ]


def test_zone_dwell_report(run, inputs, tmp_path):
    run("zone-dwell", inputs / "probe_sightings.parquet", tmp_path, "--slot", 300)
    assert [
        (record["zone"], record["dwell_time"])
        for record in read_output_records(tmp_path / "zone_dwell")
    ] == [("door", 150)]


def test_export_query_and_sql(spark, run, inputs, tmp_path):
    run("export-visits", inputs / "visits.parquet", tmp_path)
    assert len(read_output_records(tmp_path / "visits")) == 2
    output_path = run("query", "archived_come_in_rate", inputs, tmp_path)["written"]
    assert rows(spark.read.parquet(output_path)) == [(0, 2, 0.5)]
    run("sql", "SELECT max(time) AS latest FROM data", inputs, tmp_path)
    assert read_output_records(tmp_path / "answer") == [{"latest": 5000}]


@pytest.mark.parametrize(
    "arguments",
    [[], ["query", "unknown", "a", "b"], ["extract-visits", "a", "b", "--slot", "0"]],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: dwellflow {command}" in capsys.readouterr().out
