"""Tests for streaming query recovery across restarts and for output published while a query is running."""

from __future__ import annotations

import os
import time
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from dwellflow.functions.clock import DAY, HOUR
from dwellflow.queries import replays_sql as sql
from dwellflow.sources.archive import TABLE_SCHEMAS
from dwellflow.sources.store import Store
from dwellflow.streaming import boards, ingest, new_returning, people_flow, visits
from dwellflow.streaming.runner import read_landing_stream
from tests import odd_data
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    rows,
    stopped_at,
    write_archive,
    write_lines,
)

STREAMS = {
    "visits": (visits.start_visits, ["detections"], visits.VISITS, sql.STREAM_VISITS),
    "people_flow": (
        people_flow.start_people_flow,
        ["detections"],
        people_flow.MINUTE_COUNTS,
        sql.STREAM_PEOPLE_FLOW,
    ),
    "bounce_rate": (
        boards.start_bounce_rate,
        ["visits"],
        boards.BOUNCE_RATE,
        sql.STREAM_BOUNCE_RATE,
    ),
    "movements": (
        boards.start_arrivals_departures,
        ["visits"],
        boards.MOVEMENTS,
        sql.STREAM_ARRIVALS_DEPARTURES,
    ),
    "come_in": (
        boards.start_come_in_rate,
        ["visits", "people_flow"],
        boards.COME_IN_RATE,
        sql.STREAM_COME_IN_RATE,
    ),
    "new": (
        new_returning.start_new_returning,
        ["visits"],
        new_returning.DEVICE_CLASSIFICATIONS,
        sql.STREAM_NEW_RETURNING,
    ),
}
DRAIN_FUNCTIONS = {
    "visits": visits.drain_visits,
    "people_flow": people_flow.drain_people_flow,
    "new": new_returning.drain_new_returning,
}


class StreamSource:
    """A landing directory for one table and the streaming DataFrame that reads it."""

    def __init__(self, spark, base_dir: Path, table_name: str) -> None:
        self.folder = base_dir / table_name
        self.schema = TABLE_SCHEMAS[table_name]
        self.folder.mkdir()
        self.stream = read_landing_stream(spark, str(self.folder), self.schema)

    def land(self, records: Iterable[Sequence], days_old: int = 0) -> None:
        path = self.folder / f"{uuid4().hex}.parquet"
        pq.write_table(to_arrow_table(records, self.schema), path)
        backdate_file(path, days_old)


def backdate_file(path: Path | str, days: int) -> None:
    mtime = time.time() - days * DAY
    os.utime(path, (mtime, mtime))


@pytest.fixture
def partitions_read(monkeypatch) -> dict[str, set[int]]:
    """Record the partitions scanned by the most recent read of each stored table."""
    partitions_by_table = {}
    original_read = Store.read

    def spy_read(store, table, partitions=None):
        partitions_by_table[table.name] = (
            store.partitions(table) if partitions is None else set(partitions)
        )
        return original_read(store, table, partitions)

    monkeypatch.setattr(Store, "read", spy_read)
    return partitions_by_table


@pytest.mark.parametrize("name", STREAMS)
def test_exactly_once_output_with_restarts_split_batches_and_old_files(
    spark, tmp_path, name
):
    """Rows are unordered within an input batch, triggers end mid-batch, and each file is backdated 30 more days."""
    start_stream, input_names, output_table, reference_sql = STREAMS[name]
    tables = odd_data.tables(seed=2)
    store_path = str(tmp_path / "store")
    sources = {
        table_name: StreamSource(spark, tmp_path, table_name)
        for table_name in input_names
    }
    split_pcts = [0, *sorted(Random(name).sample(range(10, 90), 3)), 100]

    def land_and_run(chunk: int) -> None:
        for table_name, source in sources.items():
            data = (
                tables[table_name]
                if table_name == "people_flow"
                else sorted(tables[table_name], key=lambda row: row[-1])
            )
            source.land(
                data[
                    len(data)
                    * split_pcts[chunk]
                    // 100 : len(data)
                    * split_pcts[chunk + 1]
                    // 100
                ],
                days_old=30 * chunk,
            )
        start_stream(
            *(source.stream for source in sources.values()), store_path
        ).awaitTermination()

    land_and_run(0)
    with stopped_at(Store, "commit"):
        land_and_run(1)
    with stopped_at(Store, "commit", after_call=True):
        land_and_run(2)
    land_and_run(3)
    if name in DRAIN_FUNCTIONS:
        for _ in range(2):
            DRAIN_FUNCTIONS[name](spark, store_path)
    output_df = Store(spark, store_path).read(output_table)
    assert_matches_sql(
        output_df.columns,
        rows(output_df),
        write_archive(tmp_path, tables),
        reference_sql,
    )


def test_visits_are_appended_once_finalized_by_watermark(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "detections")
    store_path = str(tmp_path / "store")

    def run_batch(batch_no: int, **times_by_mac: list[int]) -> list[tuple]:
        source.land(
            (mac, timestamp, batch_no)
            for mac in times_by_mac
            for timestamp in times_by_mac[mac]
        )
        visits.start_visits(
            source.stream, store_path, land_whole=True
        ).awaitTermination()
        return rows(Store(spark, store_path).read(visits.VISITS))

    merged_visit = ("a", 950, 1370, 420)
    idle_visit = ("a", 3000, 3060, 60)
    assert run_batch(1, a=[1000, 1300, 3000]) == []
    assert run_batch(2, a=[950, 1150], b=[10_000]) == [merged_visit]
    assert rows(Store(spark, store_path).read(visits.IDLE_OPEN_VISITS)) == [idle_visit]
    assert run_batch(3, a=[3010, 6399, 6400]) == [merged_visit, idle_visit]
    assert rows(Store(spark, store_path).read(visits.IDLE_OPEN_VISITS)) == []
    assert run_batch(4, a=[6410]) == [merged_visit, idle_visit]
    assert Store(spark, store_path).progress["late_rows"] == 2

    visits.drain_visits(spark, store_path)
    with pytest.raises(Exception, match="has been drained"):
        run_batch(5, a=[20_000])


def test_returning_device_has_at_most_one_idle_open_visit(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "detections")
    store_path = str(tmp_path / "store")
    for day in range(20):
        source.land([("abc"[day % 3], day * DAY, day)])
        visits.start_visits(
            source.stream, store_path, land_whole=True
        ).awaitTermination()
    idle_visits = Store(spark, store_path).read(visits.IDLE_OPEN_VISITS)
    assert rows(idle_visits.select("mac", "in_time")) == [
        ("a", 18 * DAY),
        ("c", 17 * DAY),
    ]
    assert Store(spark, store_path).read(visits.VISITS).count() == 17


def test_sighting_is_not_marked_late_by_its_own_input_batch(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "detections")
    store_path = str(tmp_path / "store")
    for chunk in ([("x", 50_000, 1)], [("a", 1000, 1), ("a", 5000, 1)]):
        source.land(chunk)
        visits.start_visits(source.stream, store_path).awaitTermination()
    visits.drain_visits(spark, store_path)
    assert rows(Store(spark, store_path).read(visits.VISITS)) == [("a", 1000, 1060, 60)]
    assert Store(spark, store_path).progress["late_rows"] == 0


def test_device_classification_waits_for_complete_input_batch_and_prunes_partitions(
    spark, tmp_path, partitions_read
):
    source = StreamSource(spark, tmp_path, "visits")
    store_path = str(tmp_path / "store")
    for day, batch_no in ((2, 1), (0, 1), (70, 2), (35, 1)):
        source.land([("a", day * DAY, None, 60, batch_no)])
        new_returning.start_new_returning(source.stream, store_path).awaitTermination()
    new_returning.drain_new_returning(spark, store_path)
    assert partitions_read[new_returning.DEVICE_CLASSIFICATIONS.name] == {10}

    store = Store(spark, store_path)
    expected = [
        ("a", 0, 1, True),
        ("a", 2 * DAY, 1, False),
        ("a", 35 * DAY, 1, False),
        ("a", 70 * DAY, 2, False),
    ]
    assert rows(store.read(new_returning.DEVICE_CLASSIFICATIONS)) == expected
    assert rows(store.read(new_returning.FIRST_VISIT_DAYS)) == [("a", 0)]
    assert store.progress["out_of_order_rows"] == 1


def test_minute_counts_are_published_while_query_is_running(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "detections")
    store_path = str(tmp_path / "store")
    query = people_flow.start_people_flow(
        source.stream,
        store_path,
        trigger={"processingTime": "0 seconds"},
        land_whole=True,
    )

    def run_batch(*records: tuple) -> list[tuple]:
        source.land(records)
        query.processAllAvailable()
        return rows(Store(spark, store_path).read(people_flow.MINUTE_COUNTS))

    try:
        assert run_batch((None, 5, 1)) == []
        assert run_batch(("a", 0, 2), ("b", 70, 2), ("c", 3670, 2)) == [(0, 1, 1)]
        assert run_batch(("late", 69, 3), ("a", 70, 3), ("c", 3780, 3)) == [
            (0, 1, 1),
            (60, 2, 2),
            (120, 0, 2),
        ]
    finally:
        query.stop()


def test_ongoing_visit_carries_over_into_recomputed_months(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "visits")
    store_path = str(tmp_path / "store")
    month = 30 * 86400
    for visit in [
        ("long", 0, 3 * month),
        ("short", 2 * month, 2 * month + 300),
        ("backwards", 9, 0),
    ]:
        source.land([visit])
        boards.start_arrivals_departures(source.stream, store_path).awaitTermination()
    expected = [
        (0, 1, 0, 1),
        (2 * month, 1, 0, 2),
        (2 * month + 300, 0, 1, 1),
        (3 * month, 0, 1, 0),
    ]
    assert rows(Store(spark, store_path).read(boards.MOVEMENTS)) == expected


def test_log_ingest_deduplicates_sightings_and_quarantines_invalid_lines(
    spark, tmp_path, partitions_read
):
    log_dir = tmp_path / "log"
    store_path = str(tmp_path / "store")

    def land_and_run(filename: str, *lines: str) -> None:
        backdate_file(
            write_lines(log_dir / filename, lines), days=30 * int(filename[0])
        )
        ingest.start_log_ingest(spark, str(log_dir), store_path).awaitTermination()

    # The log lines are synthetic; one is intentionally truncated.
    land_and_run(
        "1.log", '{"mac":"a","time":1}', '{"mac":"a","time":900000}', '{"mac":'
    )
    with stopped_at(Store, "commit"):
        land_and_run(
            "2.log",
            '{"time": 1, "mac": "\\u0061", "rssi": -3}',
            '{"mac":"b","time":1}',
            '{"mac":',
        )
    with stopped_at(Store, "commit", after_call=True):
        land_and_run("3.log", '{"mac":"b","time":1}')
    land_and_run("4.log", '{"mac":"b"}', '{"mac":"a","time":900000}')
    assert partitions_read[ingest.SIGHTINGS.name] == {0, 900000 // HOUR}
    store = Store(spark, store_path)
    assert rows(store.read(ingest.SIGHTINGS)) == [("a", 1), ("a", 900000), ("b", 1)]
    quarantined = [
        (Path(path).name, status)
        for path, _, status in rows(store.read(ingest.QUARANTINE))
    ]
    assert quarantined == [
        ("1.log", "malformed"),
        ("2.log", "malformed"),
        ("4.log", "bad_time"),
    ]
