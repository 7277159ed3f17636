"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellflow.sources import schemas
from dwellflow.sources.archive import TABLE_SCHEMAS


class DataFrameFactory:
    """Build test DataFrames from plain tuples."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def of(self, data: Iterable[Sequence], schema: StructType | str) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self.spark.createDataFrame(to_arrow_table(data, schema))

    def detections(self, data: Iterable[Sequence]) -> DataFrame:
        return self.of(data, schemas.SIGHTING)

    def heard(self, **times_by_mac: Iterable[int]) -> DataFrame:
        return self.detections(
            (mac, time) for mac, times in times_by_mac.items() for time in times
        )

    def visits(self, data: Iterable[Sequence]) -> DataFrame:
        """Build a visits DataFrame from (mac, in_time, stay_time) tuples."""
        return self.of(
            ((mac, start, start + stay, stay) for mac, start, stay in data),
            schemas.VISIT,
        )

    def flow(self, data: Iterable[Sequence]) -> DataFrame:
        return self.of(data, schemas.READING)


def to_arrow_table(data: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in data], to_arrow_schema(schema)
    )


def write_archive(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(archive: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{archive}/{name}.parquet'")
    return connection


def fetch_sql_rows(archive: str, sql: str) -> list[tuple]:
    with connect_duckdb(archive) as connection:
        return sort_rows(connection.sql(sql).fetchall())


def assert_matches_sql(
    columns: list[str], actual: list[tuple], archive: str, sql: str
) -> None:
    with connect_duckdb(archive) as connection:
        relation = connection.sql(sql)
        assert columns == relation.columns
        expected = sort_rows(relation.fetchall())
    assert actual == [
        tuple(
            (
                pytest.approx(value, rel=1e-12, abs=1e-12)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in expected
    ]


def sort_rows(data: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, data), key=lambda row: [(value is not None, value) for value in row]
    )


def rows(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextmanager
def stopped_at(target: object, name: str, after_call: bool = False) -> Iterator[None]:
    """Simulate a crash just before or after the call to ``target.name`` and assert that the block raises."""
    original = getattr(target, name)

    def inject_failure(*args, **kwargs):
        if after_call:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(target, name, inject_failure)
        yield


def write_lines(path: Path, lines: Iterable[str | dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    path.write_bytes("".join(f"{text}\n" for text in texts).encode())
    return str(path)


def read_output_records(folder: Path) -> list[dict]:
    """Read the JSON Lines records from an output folder's part files, in file order."""
    return [
        json.loads(line)
        for part in sorted(folder.glob("part-*"))
        for line in part.read_bytes().splitlines()
    ]


def reference_visits(
    sightings: Iterable[Sequence], slot: int = 120, back_off: int = 60
) -> list[tuple]:
    """Sessionize sightings sequentially into (mac, in_time, out_time, stay_time, second_num, is_open) tuples."""
    times_by_mac = defaultdict(set)
    for mac, time, *_ in sightings:
        if mac is not None and time is not None:
            times_by_mac[mac].add(time)

    def get_slot_index(visit: list[int], time: int) -> int:
        return -((visit[0] - time) // slot)

    result = []
    for mac, times in times_by_mac.items():
        visits: list[list[int]] = []
        for time in sorted(times):
            if (
                visits
                and get_slot_index(visits[-1], time)
                - get_slot_index(visits[-1], visits[-1][-1])
                < 2
            ):
                visits[-1].append(time)
            else:
                visits.append([time])
        for visit in visits:
            stay = slot * (get_slot_index(visit, visit[-1]) + 1) - back_off
            result.append(
                (mac, visit[0], visit[0] + stay, stay, len(visit), visit is visits[-1])
            )
    return sorted(result)


def reference_closed_visits(
    sightings: Iterable[Sequence], slot: int = 120, back_off: int = 60
) -> list[tuple]:
    return [
        visit[:4]
        for visit in reference_visits(sightings, slot, back_off)
        if not visit[5]
    ]


@contextmanager
def stored_row_counts() -> Iterator[list[int]]:
    """Record the row count of each Parquet table written inside the block."""
    counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        counts.append(pq.read_table(urlparse(path).path).num_rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_count)
        yield counts
